"""Write a corpus as flat arrays of token ids with Elias-Fano document boundaries, and read it back.

Output folder layout:

``shards/NAME.ids``
    The concatenated token ids of consecutive documents, as little-endian uint16, or uint32 if the
    vocabulary requires it. There is no header, so a trainer can memory-map the file.
``shards/NAME.index``
    A header, then two Elias-Fano sequences: the document start offsets followed by the total token
    count, and the document ids relative to the minimum id. The index costs under two bytes per
    document for documents of a thousand tokens.
``manifest``
    A Parquet table with one row per shard: its name, counts and the corpus-wide ``start`` offset of
    its first token. It is written last. Each task attempt uses unique shard names, and only shards
    from attempts that Spark commits are listed, so the write tolerates executor loss.
"""

from __future__ import annotations

import io
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from tickmart.llm.batches import split_by_cost, text_or_empty, split_by_bytes
from tickmart.llm.elias_fano import EliasFano
from tickmart.llm.ragged import lengths_to_offsets
from tickmart.llm.tables import resolve_file_system
from tickmart.llm.token_ids import BatchEncoder, load_tokenizer
from tickmart.operators.ordered import with_exclusive_cumsum
from tickmart.session import checkpoint
from tickmart.sources.files import HadoopFileSystem

TOKENS_PER_SHARD = 1 << 27

_BYTES_PER_CHUNK = 8 << 20
_TOKENS_PER_READ = 1 << 21
_MAGIC = b"TOKENEF1"
# Magic bytes, bytes per token id, number of null document ids, and minimum document id.
_HEADER_FORMAT = "<8sBIq"
_SHARDS_SCHEMA = "task long, part long, shard string, n_documents long, n_tokens long, index_bytes long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the token ids in ``doc_id`` order.

    Returns the manifest. ``folder`` must be on shared storage and must not already contain token
    files. Texts are globally sorted, and each task streams its partition into shards, rolling over
    to a new shard once ``tokens_per_shard`` is reached.

    A null or empty text produces only the EOS token, and texts are never truncated. Null ids sort
    first. Rows with duplicate ids are all written, ordered by text. Other columns are ignored,
    and an empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    fs.make_folder(f"{folder}/shards")
    shard_dir = fs.absolute(f"{folder}/shards")
    tokenizer = load_tokenizer(tokenizer_file)
    id_bytes = 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode(
            batches, BatchEncoder(broadcast_tokenizer.value), eos_id, id_bytes
        )
        partition_id = TaskContext.get().partitionId()
        for part, first in enumerate(chunks):
            name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
            counts = _write_shard(
                f"{shard_dir}/{name}", chain([first], chunks), tokens_per_shard
            )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "shard": name, **counts}]
            )

    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    shards = checkpoint(
        _range_partition_and_sort(texts).mapInArrow(write_partition, _SHARDS_SCHEMA)
    )
    manifest = with_exclusive_cumsum(
        shards, [], ["task", "part"], start="n_tokens"
    ).drop("task", "part")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds its token ids, including
    the EOS token, as little-endian unsigned 32-bit integers.
    """
    shard_dir = HadoopFileSystem(spark, folder).absolute(f"{folder}/shards")
    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard_documents(
                TokenShard(f"{shard_dir}/{row['shard']}"), row["start"]
            )

    by_shard = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for a shard, given its path without extension. Needs no SparkSession."""

    def __init__(self, path: str) -> None:
        self._system, self._path = resolve_file_system(path)
        with self._system.open_input_stream(f"{self._path}.index") as file:
            index = io.BytesIO(file.read())
        header = struct.unpack(
            _HEADER_FORMAT, index.read(struct.calcsize(_HEADER_FORMAT))
        )
        magic, self._id_bytes, self._unnamed, self._least_id = header
        if magic != _MAGIC:
            raise ValueError(f"{path}.index is not the index of a token shard")
        self.boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens(*self.boundaries.select(position, position + 2).tolist())

    def find(self, doc_id: int) -> int | None:
        """Return the position of the first document with this id, or None if not found."""
        idx = bisect_left(self._doc_ids, doc_id - self._least_id)
        found = (
            idx < len(self._doc_ids) and self._doc_ids[idx] == doc_id - self._least_id
        )
        return self._unnamed + idx if found else None

    def doc_ids(self) -> pa.Array:
        """Return the document ids in storage order."""
        non_null_ids = (
            self._doc_ids.select(0, len(self._doc_ids)).astype(np.int64)
            + self._least_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``, ignoring document boundaries."""
        with self._system.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at((stop - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)


@dataclass(frozen=True)
class _Chunk:
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    # Include a text prefix in the partition key so that a skewed doc_id is spread across tasks.
    text_prefix = substring("text", 1, 32)
    return texts.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: BatchEncoder, eos_id: int, id_bytes: int
) -> Iterator[_Chunk]:
    for batch in batches:
        for row_slice in split_by_bytes(batch["text"], _BYTES_PER_CHUNK):
            encoded = encoder.encode(batch["text"][row_slice])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id)
            yield _Chunk(
                batch["doc_id"][row_slice], lengths + 1, ids.astype(f"<u{id_bytes}")
            )


def _write_shard(
    path: str, chunks: Iterator[_Chunk], target_tokens: int
) -> dict[str, int]:
    """Write chunks until ``target_tokens`` is reached or input ends; return the shard's counts."""
    fs, path = resolve_file_system(path)
    doc_ids, lengths, n_tokens = [], [], 0
    with fs.open_output_stream(f"{path}.ids") as file:
        for chunk in chunks:
            file.write(chunk.ids.tobytes())
            doc_ids.append(chunk.doc_ids.drop_null().to_numpy().copy())
            lengths.append(chunk.lengths)
            n_tokens += len(chunk.ids)
            if n_tokens >= target_tokens:
                break
    non_null_ids = np.concatenate(doc_ids)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    n_documents = len(boundaries) - 1
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    index = (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            chunk.ids.itemsize,
            n_documents - len(non_null_ids),
            min_id,
        )
        + EliasFano.encode(boundaries).to_bytes()
        + EliasFano.encode((non_null_ids - min_id).astype(np.uint64)).to_bytes()
    )
    with fs.open_output_stream(f"{path}.index") as file:
        file.write(index)
    return {"n_documents": n_documents, "n_tokens": n_tokens, "index_bytes": len(index)}


def _read_shard_documents(
    shard: TokenShard, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = shard.doc_ids()
    boundaries = shard.boundaries.select(0, len(shard) + 1).astype(np.int64)
    for row_slice in split_by_cost(np.diff(boundaries), _TOKENS_PER_READ):
        offsets = boundaries[row_slice.start : row_slice.stop + 1]
        ids = shard.tokens(int(offsets[0]), int(offsets[-1])).astype("<u4")
        buffers = [None, pa.py_buffer(4 * (offsets - offsets[0])), pa.py_buffer(ids)]
        packed = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": packed.cast(pa.binary()),
            }
        )
