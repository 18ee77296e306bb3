"""Tests for token counting and packing, checked against the tokenizer library run on whole texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moundwatch.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from moundwatch.llm.token_counts import count_tokens
from moundwatch.llm.tokenizing import BulkTokenizer, get_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, count_value_combinations

FRAGMENTS = [*" \n\t\r\u00a0\u2003\u3000\x85\x1c'aé7.<", "  ", "'s"]
texts = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def bulk(library) -> BulkTokenizer:
    return BulkTokenizer(library.to_str())


@settings(max_examples=400)
@given(st.lists(texts, min_size=1, max_size=5))
def test_bulk_tokenizer_matches_library(library, bulk, batch):
    expected = [library.encode(text, add_special_tokens=False).ids for text in batch]
    assert bulk.ids(pa.array(batch)).to_pylist() == expected
    counts = [
        sum(map(bulk.n_pieces, pre_tokens))
        for pre_tokens in bulk.pre_tokens(pa.array(batch)).to_pylist()
    ]
    assert counts == list(map(len, expected))


@pytest.mark.parametrize("n_common", [0, 300, 200_000])
def test_token_counts_are_independent_of_broadcast_size(spark, library, n_common):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = Counter(
        (doc_id, len(text.encode()), len(library.encode(text).ids))
        for doc_id, text in rows
    )
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), get_tokenizer_path(), n_common
    )
    assert (
        count_value_combinations(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    )


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = split_into_powers_of_two(np.array([1, 21, 8, 7]), 8)
    assert doc_indices.tolist() == [0, 1, 1, 1, 1, 2, 3, 3, 3] and lengths.tolist() == [
        1,
        8,
        8,
        4,
        1,
        8,
        4,
        2,
        1,
    ]


def test_packs_each_token_into_exactly_one_unpadded_sequence(spark, library, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = [*library.encode(text or "").ids, 7]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    write_buckets(
        pack_documents(docs_df, get_tokenizer_path(), 256, end_id=7),
        str(tmp_path / "packed"),
    )
    written_df = spark.read.parquet(str(tmp_path / "packed"))
    sequences = written_df.collect()
    actual = Counter()
    for seq in sequences:
        ids = np.frombuffer(seq.ids, "<u4").tolist()
        assert len(ids) == seq.length <= 256 and seq.length.bit_count() == 1
        actual.update(
            (seq.doc_id, seq.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, seq.start)
        )
    assert actual == expected and len({seq.sequence_id for seq in sequences}) == len(
        sequences
    )
    repacked_df = pack_documents(
        docs_df.repartition(2), get_tokenizer_path(), 256, end_id=7
    )
    assert count_value_combinations(
        repacked_df, "sequence_id", "doc_id", "start"
    ) == count_value_combinations(written_df, "sequence_id", "doc_id", "start")


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = documents(spark, [])
    assert (
        count_tokens(empty_df, get_tokenizer_path()).isEmpty()
        and pack_documents(empty_df, get_tokenizer_path()).isEmpty()
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(empty_df, get_tokenizer_path(), 1000)
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(empty_df, get_tokenizer_path("word_bpe_49k.json"))
