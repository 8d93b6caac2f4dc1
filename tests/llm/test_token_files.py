"""Tests for token files, which store token IDs in order with a compact Elias-Fano index."""

import io
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows
from tickmart.llm import queries
from tickmart.llm.elias_fano import EliasFano
from tickmart.llm.token_files import TokenShard, read_token_files, write_token_files
from tickmart.llm.token_ids import BatchEncoder, load_tokenizer, tokenizer_path

TOKENIZER_FILE = tokenizer_path(queries.BYTE_TOKENIZER)
TOKENIZER = load_tokenizer(TOKENIZER_FILE)
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85  aZéЖ×数1.,'|<", "'s", "'re", "the", "<|endoftext|>"]


def reference_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_rows(sorted_docs):
    ids = [np.array([*reference_token_ids(text), 0], "<u4") for _, text in sorted_docs]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(tokens), tokens.tobytes())
        for row, offset, tokens in zip(sorted_docs, offsets, ids)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=60).map(sorted)
)
def test_elias_fano_round_trips_sorted_integers(numbers):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(numbers, np.uint64)).to_bytes())
    )
    assert list(encoded) == encoded.select(0, len(encoded)).tolist() == numbers


def test_elias_fano_selects_across_sample_boundaries_with_near_optimal_size():
    numbers = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5000))
    encoded = EliasFano.encode(numbers)
    for start, stop in [(0, 1), (255, 257), (256, 512), (1000, 4000), (4999, 5000)]:
        assert encoded.select(start, stop).tolist() == numbers[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / 5000 < math.log2(numbers[-1] / 5000) + 2.3


def test_elias_fano_rejects_unsorted_input():
    with pytest.raises(ValueError, match="sorted"):
        EliasFano.encode(np.array([2, 1]))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    encoded = BatchEncoder(TOKENIZER).encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = load_tokenizer(tokenizer_path("word_bpe_49k.json"))
    encoded = BatchEncoder(tokenizer).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert encoded.to_pylist() == [
        reference_token_ids(text, tokenizer) for text in EDGE_CASE_TEXTS[1:]
    ]


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_round_trip_in_sorted_order(spark, tmp_path):
    sorted_docs = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a twin"),
        (50, "a twin"),
        (50, "another text of that id"),
        (60, generate_text("long", 60_000)),
        (2**63 - 1, "greatest"),
    ]
    documents = table(
        spark, f"{TEXT_SCHEMA}, start long, ids string", sorted_docs[::-1]
    )
    manifest = write_token_files(documents, str(tmp_path / "a b"), TOKENIZER_FILE)
    assert manifest.count() > 1
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "a b")), expected_rows(sorted_docs)
    )


def test_reads_single_document_without_spark(spark, tmp_path):
    documents = table(spark, TEXT_SCHEMA, [(3 * i, f"text {i}") for i in range(600)])
    (row,) = write_token_files(documents, str(tmp_path), TOKENIZER_FILE).collect()
    shard = TokenShard(f"{tmp_path}/shards/{row.shard}")
    assert shard[shard.find(3 * 300)].tolist() == [*reference_token_ids("text 300"), 0]
    assert shard.find(1) is shard.find(-1) is shard.find(9999) is None
    assert row.index_bytes < 2 * len(shard)


def test_ignores_orphaned_shards_from_failed_attempts(spark, tmp_path):
    write_token_files(
        table(spark, TEXT_SCHEMA, [(1, "one")]), str(tmp_path), TOKENIZER_FILE
    )
    (tmp_path / "shards" / "000000-0000-lost.ids").write_bytes(b"cut off")
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_rows([(1, "one")])
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, TEXT_SCHEMA), str(tmp_path), TOKENIZER_FILE)


def test_empty_table_writes_no_shards(spark, tmp_path):
    assert write_token_files(
        table(spark, TEXT_SCHEMA), str(tmp_path), TOKENIZER_FILE
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, tiny_folder):
    sorted_docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(tiny_folder, "documents")
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(sorted_docs)]
    assert_same_rows(queries.token_files(spark, tiny_folder), expected)
