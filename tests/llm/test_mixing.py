"""Tests for source mixing: targets, the splitting tree's distribution, and word and document sampling."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from moundwatch.llm.mixing import MixSettings, compute_capped_targets, mix_sources
from moundwatch.llm.queries import cycling_weights
from moundwatch.llm.splitting_tree import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    split_quotas,
)
from moundwatch.operators.lookups import literal_table
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_rows,
    documents,
    generate_text,
    count_value_combinations,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
SMALL_MIX_SETTINGS = MixSettings(block_words=100, min_shards=5)


def make_corpus():
    rows = [(doc_id, text, "big") for doc_id, text in make_edge_case_rows()]
    rows += [
        (100 + n, generate_text(50 + 7 * n, n), (None, "Z", "é", "é")[n % 4])
        for n in range(60)
    ]
    return [*rows, (200, generate_text(30, 0), "tiny"), (201, None, "void")]


def test_capped_targets_redistribute_excess_until_all_within_cap():
    assert compute_capped_targets([10, 100, 890], [1, 1, 1], Fraction(1000), 3) == [
        30,
        300,
        670,
    ]
    assert compute_capped_targets(
        [500, 500, 0, 9], [1, 3, 5, 0], Fraction(1000), 3
    ) == [250, 750, 0, 0]
    assert compute_capped_targets([5, 5], [1, 2], Fraction(100), 3) == [15, 15]


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(*sizes):
        sample_col = sample_hypergeometric(
            *(F.lit(size).cast("long") for size in sizes), F.col("id")
        )
        return spark.range(4000).select(sample_col.alias("k"))

    observed = count_value_combinations(draw_samples(20, 7, 16), "k")
    for k in range(8):
        assert observed[k,] / 4000 == pytest.approx(
            math.comb(7, k) * math.comb(13, 16 - k) / math.comb(20, 16), abs=0.025
        )
    mean, variance = (
        draw_samples(10**12, 4000, 5 * 10**11).agg(F.avg("k"), F.variance("k")).first()
    )
    assert mean == pytest.approx(2000, abs=2) and variance == pytest.approx(
        1000, rel=0.1
    )


@pytest.mark.parametrize("sizes", [[6], [4, 3], [3, 0, 1, 4, 2]])
def test_samples_follow_multivariate_hypergeometric_distribution(spark, sizes):
    counts = sample_multivariate_hypergeometric(F.lit(sizes), F.lit(4), F.col("id"))
    observed = Counter(
        tuple(row[0]) for row in spark.range(6000).select(counts).collect()
    )
    valid_outcomes = [
        outcome
        for outcome in product(*(range(size + 1) for size in sizes))
        if sum(outcome) == 4
    ]
    assert set(observed) == set(valid_outcomes)
    for outcome in valid_outcomes:
        probability = math.prod(map(math.comb, sizes, outcome)) / math.comb(
            sum(sizes), 4
        )
        assert observed[outcome] / 6000 == pytest.approx(probability, abs=0.02)


@pytest.mark.parametrize(
    ("n_shards", "n_sources"), [(1, 4), (7, 4), (300, 4), (20, 10_000)]
)
def test_split_quotas_preserves_quotas_and_balances_shards(spark, n_shards, n_sources):
    quotas = {0: 1000, 1: 3, 2: 0, 3: 250} | {
        source: source % 9 for source in range(4, n_sources)
    }
    allocations_df = split_quotas(
        literal_table(spark, quotas.items(), "source_no int, n_blocks long"),
        n_shards,
        0,
    )
    slots, shard_sizes = defaultdict(list), Counter()
    for shard, source, first_slot, n_blocks in sorted(allocations_df.collect()):
        slots[source] += range(first_slot, first_slot + n_blocks)
        shard_sizes[shard] += n_blocks
    assert all(slots[source] == list(range(quota)) for source, quota in quotas.items())
    assert (
        sorted(shard_sizes) == list(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def reference_targets(sizes, weights):
    """Compute targets by brute-force search for the subset of sources capped at three times their size."""
    for capped in (
        subset for n in range(len(weights)) for subset in combinations(weights, n)
    ):
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        scale = Fraction(
            sizes.total() - sum(3 * sizes[name] for name in capped), uncapped_weight
        )
        if all(
            (scale * weight > 3 * sizes[name]) == (name in capped)
            for name, weight in weights.items()
        ):
            return {
                name: min(scale * weight, 3 * sizes[name])
                for name, weight in weights.items()
            }


def test_each_source_meets_target_with_disjoint_spans(spark):
    rows, sizes = make_corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    source_names = ["Z", "big", "tiny", "void", "é", None]
    targets = reference_targets(
        sizes, dict(zip(source_names, [1, 2, 3, 1, 2, 3], strict=True))
    )

    mix = mix_sources(
        documents(spark, rows, DOCS_SCHEMA), cycling_weights, SMALL_MIX_SETTINGS
    )
    usage = mix.usage().collect()
    sampled_counts = Counter()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert len(usage) == len(rows) and sampled_counts == {
        name: round(target) for name, target in targets.items()
    }

    spans = mix.spans.collect()
    words = {
        (span.serial, span.pass_no, span.first_word + n)
        for span in spans
        for n in range(span.n_words)
    }
    assert len(words) == sampled_counts.total() and len(
        {(span.shard, span.position) for span in spans}
    ) == len(spans)
    for shard in range(5):
        assert sum(
            span.n_words for span in spans if span.shard == shard
        ) == pytest.approx(len(words) / 5, rel=0.05)
    reordered_mix = mix_sources(
        documents(spark, rows[::-1], DOCS_SCHEMA).repartition(5),
        cycling_weights,
        SMALL_MIX_SETTINGS,
    )
    span_columns = ("shard", "position", "key", "pass_no", "first_word", "n_words")
    assert count_value_combinations(reordered_mix.spans, *span_columns) == Counter(
        tuple(span[name] for name in span_columns) for span in spans
    )


def test_whole_documents_are_repeated_or_dropped(spark, caplog):
    rows = [
        (n, generate_text(40, n), "common" if n > 9 else "rare") for n in range(100)
    ] + [(100, generate_text(40, 100), "unlisted")]
    docs = documents(spark, [*rows, rows[0]], DOCS_SCHEMA)
    mixed_df = mix_sources(
        docs, {"common": 1, "rare": 1}, SMALL_MIX_SETTINGS
    ).whole_documents(docs)
    copy_counts = count_value_combinations(mixed_df, "doc_id", "text", "source")
    assert mixed_df.columns == docs.columns and set(copy_counts) < set(rows[:100])
    assert [copy_counts[row] for row in rows[:10]] == [6] + [
        3
    ] * 9 and copy_counts.total() == 102
    assert "'unlisted', have no weight" in caplog.text


def test_accepts_empty_input_and_rejects_too_many_sources(spark):
    assert (
        mix_sources(documents(spark, [], DOCS_SCHEMA), cycling_weights)
        .usage()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(
            documents(spark, make_corpus(), DOCS_SCHEMA),
            cycling_weights,
            MixSettings(max_sources=2),
        )
