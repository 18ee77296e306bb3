"""Tests for substring deduplication and its run-length index, checked against brute-force searches."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moundwatch.llm import repeats
from moundwatch.llm.anchors import find_segments
from moundwatch.llm.arrays import lengths_to_offsets
from moundwatch.llm.repeats import decode_kept_bytes, remove_repeats
from moundwatch.llm.run_length_index import (
    SEPARATOR,
    RunLengthIndex,
    mark_repeated_positions,
    build_suffix_array,
)
from moundwatch.sources.datasets import read_dataset
from tests.building import session_settings
from tests.llm.corpora import make_edge_case_rows, documents, generate_text

SEPARATOR_BYTES = bytes([SEPARATOR])
string_lists = st.lists(
    st.text("ab\0", min_size=1, max_size=40), min_size=1, max_size=6
)
shards = string_lists.map(
    lambda parts: b"".join(part.encode() + SEPARATOR_BYTES for part in parts)
)


def reference_removal(rows, min_length):
    """Scan byte windows in corpus order and remove each one that has already been seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                is_removed[start : start + min_length] = True
            seen.add(window)
        edges = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        spans = tuple(zip(edges[::2], edges[1::2], strict=True))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
        )
    return Counter(results[row] for row in rows)


def run_removal(docs_df, **options):
    rows = remove_repeats(docs_df, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(max_examples=200)
@given(shards)
def test_matching_statistics_match_naive_suffix_sort(shard):
    text = np.frombuffer(shard, np.uint8)
    suffix_array = sorted(range(len(shard)), key=lambda start: shard[start:])
    assert build_suffix_array(text)[0].tolist() == suffix_array
    sources, lengths = RunLengthIndex.build(text).matching_statistics()
    for prev_start, start in zip(
        [len(shard), *suffix_array], suffix_array, strict=False
    ):
        match = commonprefix([shard[prev_start:], shard[start:]]).partition(
            SEPARATOR_BYTES
        )[0]
        assert lengths[start] == len(match) and (
            not match or sources[start] == prev_start
        )


@settings(max_examples=200)
@given(shards, st.integers(1, 12))
def test_repeated_positions_match_brute_force(shard, length):
    windows = [shard[start : start + length] for start in range(len(shard))]
    expected = [
        SEPARATOR_BYTES not in window and shard.find(window) < start
        for start, window in enumerate(windows)
    ]
    assert (
        mark_repeated_positions(np.frombuffer(shard, np.uint8), length).tolist()
        == expected
    )


def test_duplicate_passages_add_at_most_two_runs():
    passage = generate_text(200, 0).encode() + SEPARATOR_BYTES
    base_runs, repeated_runs = (
        len(RunLengthIndex.build(np.frombuffer(passage * n, np.uint8)).run_starts)
        for n in (1, 50)
    )
    assert repeated_runs <= base_runs + 2


def test_segments_cover_each_window_once_regardless_of_offset():
    text = (generate_text(9000, 0) + "z" * 500).encode()
    results = []
    for prefix in (b"", b"x" * 99, generate_text(3000, 1).encode()):
        data, offsets = np.frombuffer(
            prefix + text + b"tail", np.uint8
        ), lengths_to_offsets([len(prefix), len(text), 4])
        segments = np.hstack(
            [np.array(block) for block in find_segments(data, offsets, 100)]
        )
        results.append(segments[1:, segments[0] == 1].tolist())
    starts, n_windows, *_ = results[0]
    assert results[0] == results[1] == results[2] and lengths_to_offsets(
        n_windows
    ).tolist() == [*starts, len(text) - 99]


def test_removal_matches_reference_on_edge_cases(spark):
    passage = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    rows = make_edge_case_rows() + [
        (30, passage),
        (31, f"1{passage[:99]}2"),
        (32, f"3{passage[:100]}4"),
        (33, passage[200:300] + passage[:100]),
        (34, generate_text(40, "a") + passage[:60]),
        (35, passage[60:120] + generate_text(40, "b")),
        (36, generate_text(30, "c") * 3),
        (37, generate_text(30_000, "long")[1000:90_000]),
    ]
    assert run_removal(documents(spark, rows)) == reference_removal(rows, 100)


def test_removal_matches_reference_when_hot_phrase_exceeds_route_limit(spark):
    phrase = generate_text(9, "phrase")
    rows = [
        (n, f"{generate_text(12, n % 50)} {phrase} {generate_text(12, -(n % 70))}")
        for n in range(300)
    ]
    assert run_removal(
        documents(spark, rows), min_length=64, max_route_bytes=256
    ) == reference_removal(rows, 64)


def test_hot_anchor_spans_are_balanced_across_partitions(spark):
    anchor_expr = (
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 - id div 6 ELSE id END AS anchor"
    )
    spans_df = spark.range(6000).selectExpr(
        anchor_expr, "id AS span", "id AS place", "id AS variant"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        duplicates = (
            repeats._filter_duplicate_anchors(spans_df)
            .select("span", F.spark_partition_id())
            .collect()
        )
    assert sorted(span for span, _ in duplicates) == [
        n for n in range(6000) if n % 3 < 2
    ]
    assert max(
        Counter(partition_id for _, partition_id in duplicates).values()
    ) < 0.2 * len(duplicates)


def test_removal_matches_reference_on_sample_corpus(spark, sample_dir):
    docs_df = read_dataset(spark, sample_dir, "documents")
    assert run_removal(docs_df) == reference_removal(
        list(map(tuple, docs_df.select("doc_id", "text").collect())), 100
    )


def test_truncated_utf8_decodes_to_replacement_character(spark):
    assert (
        spark.range(1).select(decode_kept_bytes(F.lit("né".encode()[:-1]))).first()[0]
        == "n\ufffd"
    )


def test_handles_empty_input_and_rejects_too_small_min_length(spark):
    assert not run_removal(documents(spark, []))
    with pytest.raises(ValueError, match="window"):
        remove_repeats(documents(spark, []), min_length=3)
