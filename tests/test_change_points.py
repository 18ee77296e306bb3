"""Tests for CUSUM on keys too large for one task, checked against a single pass over each key's rows."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moundwatch.operators.change_points import CusumTest, detect_change_points
from moundwatch.operators.lookups import literal_table
from moundwatch.operators.resetting_sums import BlockTransferFunction
from moundwatch.session import GROUP_ROWS_SETTING
from tests.building import session_settings
from tests.comparing import assert_same_rows

CUSUM_TEST = CusumTest(baseline_rows=5, allowance=0.25, limit=4.5, gap_seconds=1)
# Multiples of 0.25 add without rounding error, so sums can equal 0 and the limit exactly.
QUARTER_MULTIPLES = st.one_of(st.integers(-2, 2), st.integers(-24, 24)).map(
    lambda n: n / 4
)


@settings(max_examples=500)
@given(st.lists(QUARTER_MULTIPLES, max_size=30))
def test_block_transfer_function_matches_sequential_sum(increments):
    transfer_fn = BlockTransferFunction.of(np.array(increments), CUSUM_TEST.limit)
    for initial_sum in np.arange(0, CUSUM_TEST.limit, 0.125):
        total = initial_sum
        for increment in increments:
            total = total + increment if 0 < total + increment < CUSUM_TEST.limit else 0
        assert transfer_fn.leaving(initial_sum) == total


def test_splitting_hot_keys_across_partitions_preserves_results(spark):
    rng, rows, arrival = Random(0), [], 0
    for n in range(3000):
        arrival += {700: 1_000_001, 703: 2_000_000, 1500: 1_000_000}.get(
            n, rng.randrange(2)
        )
        rows += [
            (1, arrival, n, rng.choice([None, np.nan, *np.arange(89, 91, 0.25)]))
        ] * rng.choice([1, 1, 2])
    # This key's sum rises slowly and never decays to 0, so each block depends on all preceding blocks.
    rows += [(2, n, n, 90.0 if n < 5 else 89.6875) for n in range(1000)]
    rows += [(3, n, n, None if n < 5 else 80.0) for n in range(200)] + [
        (4, n, n, 90.0 - n) for n in range(9)
    ]
    df = literal_table(spark, rows, "k long, arrival long, n long, value double")
    unsplit = detect_change_points(
        df, ["k"], ["arrival", "n"], "value", CUSUM_TEST
    ).toArrow()

    with session_settings(
        spark,
        {
            GROUP_ROWS_SETTING: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        split = detect_change_points(df, ["k"], ["arrival", "n"], "value", CUSUM_TEST)
        split = split.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(split.drop_columns("task"), unsplit)
    result_pdf = split.to_pandas()
    assert sorted(result_pdf.query("k == 2 and change_point").n_seen) == list(
        range(77, 1001, 72)
    )
    assert result_pdf.query("k == 1").task.value_counts(normalize=True).max() < 0.3
