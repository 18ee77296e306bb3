"""Rolling drift of a numeric column from its baseline within each ordered sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.operators.sequences import LENGTH_COL, WindowExtent, number_sequences


def measure_drift(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
    baseline_rows: int,
) -> DataFrame:
    """Number each key's rows in `seq` and compare the last `window_size` values with the first `baseline_rows`.

    Adds `roll_mean`, `roll_std`, `roll_slope`, `baseline` and `drift`. Null values keep their position.
    """
    sequences = number_sequences(
        df,
        keys,
        order_by,
        "seq",
        WindowExtent(head=baseline_rows, behind=window_size - 1),
    )
    rolling_window = sequences.trailing(window_size)
    with_stats = sequences.with_columns(
        {
            "roll_mean": F.avg(value_col).over(rolling_window),
            "roll_std": F.stddev_samp(value_col).over(rolling_window),
            "roll_slope": F.regr_slope(value_col, "seq").over(rolling_window),
            "baseline": sequences.head_mean(F.col(value_col), baseline_rows),
        }
    )
    return (
        with_stats.rows()
        .drop(LENGTH_COL)
        .withColumn("drift", F.col("roll_mean") - F.col("baseline"))
    )
