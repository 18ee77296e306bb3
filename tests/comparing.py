"""Helpers to compare a DataFrame with another DataFrame or a DuckDB query result, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing floats within `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"{name} has its nulls elsewhere"
        if pa.types.is_floating(left.type):
            col_tolerance = (
                max(tolerance, 1e-6) if left.type == pa.float32() else tolerance
            )
            values = [column.drop_null().to_numpy() for column in (left, right)]
            np.testing.assert_allclose(
                *values,
                rtol=col_tolerance,
                atol=col_tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        return (
            f"list<{normalize_type(dtype.value_type)}>"
            if pa.types.is_nested(dtype)
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns rounded to five decimals, ignoring nested columns."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    flat_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    keys = {
        field.name: table[field.name]
        for field in flat_fields
        if not pa.types.is_floating(field.type)
    }
    keys |= {
        field.name: pc.round(table[field.name], 5)
        for field in flat_fields
        if pa.types.is_floating(field.type)
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
