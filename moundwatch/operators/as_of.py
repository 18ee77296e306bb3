"""As-of joins: match each row to the latest preceding or earliest following row of other tables.

The tables are unioned and sorted per key, and matches are forward- or backward-filled in that order. No row pairs are
generated, so the cost scales with the row count regardless of key skew, and any number of tables needs one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.operators.scans import count_before, first_after, last_before, scan

_SIDE_COL = "_as_of_side"
_LEFT_ROW_COL = "_as_of_own"


@dataclass(frozen=True)
class Lookup:
    """The right side of an as-of join. `table` has the join key and order columns; all others are value columns.

    The match is the latest row before the left row, or the earliest after it if `forward`. Exact matches on the order
    columns count if `inclusive`. With `per_column`, a null means "no change", and each value comes from the nearest row
    where it is not null. `within` is the maximum distance in the first order column, as a number or an interval.

    With `nearest`, both directions are searched and the closer match in that column is used; `forward` then only breaks
    ties. A match with a non-null distance takes precedence over one with a null distance.
    """

    table: DataFrame
    forward: bool = False
    inclusive: bool = True
    per_column: bool = False
    within: Column | None = None
    nearest: bool = False


def as_of_join(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *lookups: Lookup,
    number_as: str | None = None,
) -> DataFrame:
    """Return each row of `df` once, with the value columns of each lookup appended, or nulls if there is no match.

    Rows are compared on the tuple of `order_by` columns, nulls first. Lookup rows that tie on those columns are ordered
    by their values, so the largest counts as the latest. Null join keys never match.
    `number_as` names an optional column of 1-based row numbers per key, computed in the same pass.
    """
    join_cols = [*keys, *order_by]
    payload_cols = [name for name in df.columns if name not in join_cols]
    lookup_value_cols = [
        [name for name in lookup.table.columns if name not in join_cols]
        for lookup in lookups
    ]
    new_cols = [name for names in lookup_value_cols for name in names] + (
        [number_as] if number_as else []
    )
    if len({*df.columns, *new_cols}) < len(df.columns) + len(new_cols):
        raise ValueError(
            f"The new columns {', '.join(new_cols)} must differ from each other and from the rows' own."
        )

    side_dfs = [
        df.select(
            *join_cols,
            F.lit(0).alias(_SIDE_COL),
            F.struct(*payload_cols).alias(_LEFT_ROW_COL),
        )
    ]
    struct_cols, scans, result_cols = [], {}, []
    for index, (lookup, names) in enumerate(
        zip(lookups, lookup_value_cols, strict=True)
    ):
        struct_cols.append(struct_col := f"_as_of_offer_{index}")
        right_df = lookup.table.dropna(subset=list(keys)).select(
            *join_cols, F.struct(*names).alias(struct_col)
        )
        side_by_direction = _sort_sides_by_direction(lookup)
        side_dfs += [
            right_df.withColumn(_SIDE_COL, F.lit(side))
            for side in set(side_by_direction.values())
        ]
        for col_group in [[name] for name in names] if lookup.per_column else [names]:
            matches = []
            values = [F.col(struct_col)[name].alias(name) for name in col_group]
            has_value = F.isnotnull(values[0] if lookup.per_column else struct_col)
            for forward, side in side_by_direction.items():
                candidate = F.when(
                    has_value & (F.col(_SIDE_COL) == side),
                    F.struct(order_by[0], *values),
                )
                matches.append(F.col(match_col := f"_as_of_match_{len(scans)}"))
                scans[match_col] = (
                    first_after(candidate) if forward else last_before(candidate)
                )
            best = _match_within_tolerance(
                reduce(partial(_closest_match, order_by[0]), matches),
                order_by[0],
                lookup.within,
            )
            result_cols += [best[name].alias(name) for name in col_group]
    if number_as:
        scans[number_as] = count_before(F.col(_SIDE_COL) == 0)
        result_cols.append((F.col(number_as) + 1).alias(number_as))

    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), side_dfs
    )
    left_cols = [
        F.col(_LEFT_ROW_COL)[name].alias(name) if name in payload_cols else F.col(name)
        for name in df.columns
    ]
    return (
        scan(union_df, keys, [*order_by, _SIDE_COL, *struct_cols], scans)
        .filter(F.col(_SIDE_COL) == 0)
        .select(*left_cols, *result_cols)
    )


def _sort_sides_by_direction(lookup: Lookup) -> dict[bool, int]:
    """Map each search direction, preferred first, to whether lookup rows sort before (-1) or after (1) tied left rows.

    This tie-break determines whether the search includes exact matches.
    """
    inclusive = {lookup.forward: lookup.inclusive} | (
        {not lookup.forward: False} if lookup.nearest else {}
    )
    return {
        forward: 1 if includes_ties == forward else -1
        for forward, includes_ties in inclusive.items()
    }


def _distance(match: Column, moment: str) -> Column:
    return F.abs(F.col(moment) - match[moment])


def _closest_match(moment: str, preferred: Column, other: Column) -> Column:
    distance = _distance(other, moment)
    use_other = F.coalesce(
        distance < _distance(preferred, moment),
        distance.isNotNull() | preferred.isNull(),
    )
    return F.when(use_other, other).otherwise(preferred)


def _match_within_tolerance(
    match: Column, moment: str, tolerance: Column | None
) -> Column:
    return (
        match
        if tolerance is None
        else F.when(_distance(match, moment) <= tolerance, match)
    )
