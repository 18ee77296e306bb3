"""Tests for quotient filters and phrase mining against dictionary-based reference counts."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundwatch.llm import collocations
from moundwatch.llm.collocations import mine_phrases, top_phrases
from moundwatch.llm.ngrams import NgramCountSettings, NgramCounts
from moundwatch.llm.quotient_filter import (
    NgramCodec,
    QuotientFilter,
    KeyCounts,
    merge_filters,
)
from moundwatch.operators.lookups import literal_table
from tests.llm.corpora import make_edge_case_rows, documents

TEXTS_SCHEMA = "lang string, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_phrases(rows, max_words, min_count):
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            counts.update(
                (lang, *words[i : i + n])
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key) > 2
    }
    subsumed = {
        subphrase
        for (lang, *words), count in frequent.items()
        for subphrase in (
            (lang, *words[i : i + n])
            for n in range(2, len(words))
            for i in range(len(words) - n + 1)
        )
        if 2 * count >= counts[subphrase]
    }
    for (lang, *words), count in frequent.items():
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (x * y), k, x, y)
            for k, (x, y) in enumerate(split_counts)
        )
        if (lang, *words) not in subsumed:
            yield lang, " ".join(words), count, left, right, word_totals[lang], score


@pytest.mark.parametrize(
    ("length", "id_bits"), [(2, 1), (2, 9), (3, 21), (2, 32), (3, 30), (5, 40)]
)
def test_filter_sharding_and_merging_is_lossless(length, id_bits):
    rng = np.random.default_rng(id_bits)
    codec = NgramCodec(length, id_bits)
    ids = np.append(rng.integers(0, 2**id_bits, 12), [0, 2**id_bits - 1])
    blocks = [rng.choice(ids, (length, size)) for size in (1, 700, 5000)] + [
        np.ones((length, 70_000), dtype=int)
    ]
    widths = [codec.widths[0] - 2, *codec.widths[1:]]
    by_shard = {}
    actual = Counter()
    for block in blocks:
        for shard, shard_counts in KeyCounts.of(codec.permute(block)).shards(
            codec.widths[0], 2
        ):
            by_shard.setdefault(shard, []).append(
                QuotientFilter.build(shard_counts, widths)
            )
    for shard, filters in by_shard.items():
        (top, *lower), counts = merge_filters(filters, widths)
        ngrams = zip(
            *codec.restore([top | np.uint64(shard << widths[0]), *lower]), strict=True
        )
        actual.update(dict(zip(ngrams, counts, strict=True)))
    assert actual == Counter(zip(*np.hstack(blocks), strict=True))


def test_keys_with_same_top_limb_are_counted_separately():
    (top, lower), counts = KeyCounts.of(
        [np.array(limb, dtype=np.uint64) for limb in ([7, 7, 7, 3], [1, 2, 1, 2])]
    )
    assert (top.tolist(), lower.tolist(), counts.tolist()) == (
        [3, 7, 7],
        [2, 1, 2],
        [1, 2, 1],
    )


def test_filters_compress_keys_and_shards_are_balanced_for_similar_ngrams():
    codec, n = NgramCodec(3, 18), 2**16
    key_counts = KeyCounts.of(
        codec.permute([np.ones(n, dtype=int), np.ones(n, dtype=int), np.arange(n)])
    )
    assert (
        sum(map(len, QuotientFilter.build(key_counts, codec.widths)[1:]))
        < 0.85 * n * 54 / 8
    )
    assert (
        max(len(shard_counts.counts) for _, shard_counts in key_counts.shards(54, 4))
        < 1.1 * n / 16
    )


@pytest.mark.parametrize(
    ("max_words", "sizes"),
    [
        (3, NgramCountSettings()),
        (7, NgramCountSettings(2000, shard_ngrams=4000, fan_out_bits=2)),
    ],
)
def test_phrases_match_reference_on_edge_cases(spark, max_words, sizes):
    rng = random.Random(0)
    parts = [
        "New York",
        "new YORK city",
        "É é",
        "a\tb",
        "of",
        "the",
        "of the",
        ",",
        ".",
        "\r",
        "\x0b",
        "x\x00y",
        "😀 z",
    ]
    rows = [
        (rng.choice(["en", "", None, "und"]), " ".join(rng.choices(parts, k=40)))
        for _ in range(60)
    ]
    rows += [("en", text) for _, text in make_edge_case_rows()] + [
        ("de", "first word"),
        ("de", "ends here"),
    ] * 5
    docs_df = documents(spark, rows, TEXTS_SCHEMA).withColumns(
        dict.fromkeys(("phrase", "block", "a"), F.lit(0))
    )
    expected = sorted(
        reference_phrases(rows, max_words, 3),
        key=lambda row: (-row[-1], -row[2], row[1].encode()),
    )
    by_lang = {
        lang: [row for row in expected if row[0] == lang][:150]
        for lang in ("", "de", "en", "und")
    }
    ranked = [
        (lang, rank, *row[1:])
        for lang, top_rows in by_lang.items()
        for rank, row in enumerate(top_rows, 1)
    ]
    actual_df = top_phrases(
        mine_phrases(docs_df, max_words, min_count=3, sizes=sizes), 150
    )
    assert (
        sorted(map(tuple, actual_df.collect())) == ranked and len(by_lang["en"]) == 150
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    count = 10**15 + 1
    left = 10**15 + 1
    right = 10**15 + 2
    rows = [("en", "x y", count, 2), ("en", "x", left, 1), ("en", "y", right, 1)]
    frequencies_df = literal_table(
        spark, rows, "lang string, phrase string, count long, length int"
    )
    totals_df = literal_table(
        spark, [("en", left + right)], "lang string, n_words long"
    )
    monkeypatch.setattr(
        collocations, "count_ngrams", lambda *_: NgramCounts(frequencies_df, totals_df)
    )
    assert (
        mine_phrases(documents(spark, [], TEXTS_SCHEMA)).first().score
        == 10**6 * count * count // (left * right)
        == 999_999
    )


def test_empty_input_returns_no_phrases(spark):
    assert (
        top_phrases(mine_phrases(documents(spark, [], TEXTS_SCHEMA)), 5).collect() == []
    )
