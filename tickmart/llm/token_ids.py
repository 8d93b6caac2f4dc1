"""Encode batches of texts using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across pre-token boundaries. Texts can therefore be split at guaranteed
boundaries and each distinct segment encoded once. This produces the same ids as encoding the full
text with the library, at a tenth of the cost. Other tokenizer types fall back to full texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tickmart.llm.ragged import utf8_bytes
from tickmart.llm.words import split_at_offsets

_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 1 << 18

# Latin and Cyrillic letters with an optional leading space always form a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class BatchEncoder:
    """Batch equivalent of ``tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._can_cut = _splits_by_byte_level_pattern(tokenizer)
        self._alphabet = _byte_alphabet()
        tokenize = tokenizer.model.tokenize
        self._merge = lru_cache(_MAX_CACHED_WORDS)(
            lambda word: tuple([token.id for token in tokenize(word)])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if not self._can_cut:
            return self._encode_each(texts)
        segments = split_at_offsets(texts, _find_safe_pre_token_boundaries)
        is_word = pc.match_substring_regex(
            segments.distinct, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)
        ids = [
            self._encode_pre_tokens(segments.distinct.take(word_idx)),
            self._encode_each(segments.distinct.take(other_idx)),
        ]
        return segments.expand(
            pa.concat_arrays(ids).take(np.argsort(np.append(word_idx, other_idx)))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)

    def _encode_pre_tokens(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        byte_chars = self._alphabet[data].tobytes().decode("utf-16-le")
        merge = self._merge
        return pa.array(
            [merge(byte_chars[a:b]) for a, b in pairwise(offsets.tolist())], _IDS_TYPE
        )


def _splits_by_byte_level_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    strips_spaces = any(
        t.lstrip or t.rstrip for t in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not strips_spaces
        and all(
            token[:2] + token[-2:] == "<||>" and token[2:-2].isalpha()
            for token in added_tokens
        )
    )


def _find_safe_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Find split offsets after ASCII words, before runs of spaces and around single newlines."""
    padded = np.pad(data, (0, 2))

    def is_printable(byte: np.ndarray) -> np.ndarray:
        return (byte > 0x20) & (byte < 0x7F)

    # UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    def is_two_byte_lead(byte: np.ndarray) -> np.ndarray:
        return (byte >= 0xC3) & (byte < 0xE0)

    def filter_after_visible(offsets: np.ndarray) -> np.ndarray:
        return offsets[
            is_printable(padded[offsets - 1]) | is_two_byte_lead(padded[offsets - 2])
        ]

    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    # A pipe character may be part of an added token such as <|endoftext|>.
    ends_word = ~is_letter & (data < 0x80) & (data != ord("|"))
    spaces = filter_after_visible(
        np.flatnonzero((data[1:] == ord(" ")) & ~is_letter[:-1]) + 1
    )
    newlines = filter_after_visible(np.flatnonzero(data == ord("\n")))
    isolated = newlines[
        is_printable(padded[newlines + 1]) | is_two_byte_lead(padded[newlines + 1])
    ]
    return np.concatenate(
        [
            np.flatnonzero(is_letter[:-1] & ends_word[1:]) + 1,
            spaces,
            newlines,
            isolated + 1,
        ]
    )


def _byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    alphabet = np.arange(256, dtype="<u2")
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    alphabet[remapped_bytes] = 256 + np.arange(len(remapped_bytes))
    return alphabet
