"""Aggregates over several grouping sets that can be stored and merged later without the source rows.

Rows are aggregated once, at the finest grain. That small result is then rolled up to the coarser levels by merging
each measure's state: counts and sums, or a HyperLogLog sketch for distinct counts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

LEVEL_COL = "total_level"
# 16,384 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate: `state` aggregates rows, `merge` combines states and `report` computes the final value."""

    state: Column
    merge: Callable[[Column], Column]
    report: Callable[[Column], Column] = lambda state: state


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return Measure(F.count("*"), F.sum)


def mean_of(value: Column) -> Measure:
    """Return a measure for the mean of the non-null values, which is null if there are none."""
    return Measure(
        F.struct(
            F.sum(value.cast("double")).alias("total"), F.count(value).alias("n_values")
        ),
        lambda state: F.struct(
            *(F.sum(state[field]).alias(field) for field in ("total", "n_values"))
        ),
        lambda state: F.try_divide(state["total"], state["n_values"]),
    )


def approx_distinct_count(*columns: str) -> Measure:
    """Return a measure for the approximate distinct count of `columns`, ignoring rows where any of them is null."""
    all_not_null = reduce(Column.__and__, map(F.isnotnull, columns))
    sketch = F.hll_sketch_agg(F.when(all_not_null, F.xxhash64(*columns)), _SKETCH_BITS)
    return Measure(sketch, F.hll_union_agg, F.hll_sketch_estimate)


@dataclass(frozen=True)
class Cube:
    """Named `measures` aggregated over `levels`, the grouping sets of `dimensions`, which default to all subsets.

    A summary has `total_level`, the dimensions, and each measure's final value and `<name>_state`. `total_level` is the
    grouping ID: its bits mark the rolled-up dimensions, with the last dimension in the lowest bit, which distinguishes
    a subtotal from a null dimension value.
    """

    dimensions: Sequence[str]
    measures: Mapping[str, Measure]
    levels: Sequence[Sequence[str]] | None = None

    def summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` in a single scan to one row per grouping set and observed combination of dimension values."""
        states = [
            measure.state.alias(_state_column_name(name))
            for name, measure in self.measures.items()
        ]
        base_df = df.groupBy(*self.dimensions).agg(*states)
        return self._merged(
            base_df.groupingSets(self._levels(), *self.dimensions),
            F.grouping_id().alias(LEVEL_COL),
        )

    def merge(self, *summaries: DataFrame) -> DataFrame:
        """Merge summaries into one. They must have been computed from disjoint sets of rows."""
        return self._merged(
            reduce(DataFrame.unionByName, summaries).groupBy(
                LEVEL_COL, *self.dimensions
            )
        )

    def figures(self, summary_df: DataFrame) -> DataFrame:
        """Return a summary without its state columns."""
        return summary_df.select(LEVEL_COL, *self.dimensions, *self.measures)

    def _levels(self) -> list[list[str]]:
        sizes = range(len(self.dimensions) + 1)
        levels = self.levels or [
            subset for size in sizes for subset in combinations(self.dimensions, size)
        ]
        return [sorted(level) for level in dict.fromkeys(map(frozenset, levels))]

    def _merged(self, grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
        states = {name: F.col(_state_column_name(name)) for name in self.measures}
        merged_states = [
            measure.merge(states[name]).alias(_state_column_name(name))
            for name, measure in self.measures.items()
        ]
        final_values = [
            measure.report(states[name]).alias(name)
            for name, measure in self.measures.items()
        ]
        return grouped.agg(*merged_states, *extra_aggs).select(
            F.col(LEVEL_COL).cast("int"),
            *self.dimensions,
            *final_values,
            *states.values(),
        )


def _state_column_name(name: str) -> str:
    return f"{name}_state"
