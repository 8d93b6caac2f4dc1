"""Encode and decode documents with a unigram or BPE SentencePiece model.

The ``sentencepiece`` library reads the model file and normalizes text. ``piece_lattice`` segments
the sorted distinct words of each batch in a partition and produces the same ids as the library.
There is no shuffle: a corpus-wide trie would reuse more prefixes, but every word occurrence would
then have to be joined back to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from tickmart.llm.batches import split_by_cost, with_text_columns
from tickmart.llm.piece_lattice import Lattice, Vocabulary
from tickmart.llm.ragged import as_lists, lengths_to_offsets, parent_indices, utf8_bytes
from tickmart.llm.words import split_at_offsets

_WORD_MARKER = "▁"
_IDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """A serialized model, its vocabulary, and each id's decoded bytes mid-text and at the start."""

    file_content: bytes
    vocabulary: Vocabulary
    spellings: list[bytes]
    opening_spellings: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model, which must have no user-defined symbols and no pieces that span words."""
        content = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        ids = {}
        scores = {}
        byte_ids = {}
        decode_table = []
        initial_decode_table = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(_WORD_MARKER, " ")
            initial_bytes = piece_bytes = processor.decode([piece_id]).encode()
            if processor.is_byte(piece_id):
                initial_bytes = piece_bytes = bytes.fromhex(piece[3:5])
                byte_ids[initial_bytes[0]] = piece_id
            elif not (processor.is_control(piece_id) or processor.is_unknown(piece_id)):
                ids[piece], scores[piece], piece_bytes = (
                    piece_id,
                    processor.get_score(piece_id),
                    piece.encode(),
                )
            decode_table.append(piece_bytes)
            initial_decode_table.append(initial_bytes)
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(f"{path} has pieces that span words")
        vocabulary = Vocabulary(
            ids, scores, byte_ids, processor.unk_id(), not _is_unigram(processor)
        )
        return cls(content, vocabulary, decode_table, initial_decode_table)


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full ``text``, adding ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false if the text
    is changed by normalization, has an unknown character, or contains U+2581, which SentencePiece
    treats as a space. Null or empty text has no pieces. Score ties go to the longer last piece.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        processor = SentencePieceProcessor(model_proto=model.file_content)
        decode = _make_decoder(model)
        with closing(Lattice(model.vocabulary)) as lattice:
            for texts in batches:
                ids = _segment(
                    pa.array(processor.normalize(texts.to_pylist()), pa.string()),
                    lattice,
                )
                yield ids, ids.value_lengths().cast(pa.int64()), pc.equal(
                    decode(ids), texts
                )

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return with_text_columns(documents, "text", schema, encode)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown
    piece. Byte pieces that form invalid UTF-8 decode to U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_make_decoder(model), batches)

    ids = coalesce(col("piece_ids").try_cast("array<int>"), array())
    return encoded.withColumn("text", arrow_udf(decode, "string")(ids))


def _segment(normalized_texts: pa.Array, lattice: Lattice) -> pa.ListArray:
    words = split_at_offsets(
        pc.replace_substring(normalized_texts, _WORD_MARKER, " "), _find_word_starts
    )
    order = pc.sort_indices(words.distinct).to_numpy()
    ids, offsets = lattice.segment(
        words.distinct.take(order).to_numpy(zero_copy_only=False)
    )
    return words.expand(
        as_lists(pa.array(ids, pa.int32()), offsets).take(np.argsort(order))
    )


def _make_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    vocab_size = len(model.spellings)
    decode_table = pa.array(
        model.spellings + model.opening_spellings, pa.large_binary()
    )
    is_nonempty = pc.binary_length(decode_table).to_numpy() > 0

    def decode_chunk(id_lists: pa.ListArray) -> list[str]:
        lengths = id_lists.value_lengths().to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, model.vocabulary.unknown_id
        )
        nonempty_indices = np.flatnonzero(is_nonempty[ids])
        is_text_start = (
            np.diff(parent_indices(lengths)[nonempty_indices], prepend=-1) > 0
        )
        ids[nonempty_indices[is_text_start]] += vocab_size
        data, offsets = utf8_bytes(decode_table.take(ids))
        texts = np.split(data, offsets[lengths_to_offsets(lengths)[1:-1]])
        return [text.tobytes().decode(errors="replace") for text in texts]

    def decode(id_lists: pa.ListArray) -> pa.Array:
        chunks = split_by_cost(id_lists.value_lengths().to_numpy() + 1, _IDS_PER_BATCH)
        return pa.array(
            [text for chunk in chunks for text in decode_chunk(id_lists[chunk])],
            pa.string(),
        )

    return decode


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, since the library does not expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
