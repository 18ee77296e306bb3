"""Audit source corrections to stored pitches, either per revision or as a diff between two table versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import deduplicate_pitches
from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators.as_of import Lookup, as_of_join
from moundwatch.operators.differences import TableComparison
from moundwatch.operators.lookups import KeySet
from moundwatch.schema import (
    APPEARANCE_KEY,
    PITCH_KEY,
    REVISABLE_COLUMNS,
    REVISION_COLUMNS,
)
from moundwatch.session import materialize

_REVISION_ORDER = ("revised_at", "revision_id")
# Maps each revisable column to its name in the audit trail.
_SHORT_NAMES = {name: name for name in REVISABLE_COLUMNS} | {
    "estimated_woba_using_speedangle": "xwoba"
}


def build_audit_trail(revisions: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return each revision with its old values, its new values and the time it was superseded.

    `version_no` numbers a pitch's revisions by timestamp, then id. The stored pitch is the initial state; if there is
    none, `matched` is false and the initial values are null. Only revised pitches are shuffled.
    """
    revisions = replace_nans_with_nulls(revisions.select(*REVISION_COLUMNS))
    revised_pitches = KeySet.of(revisions, PITCH_KEY).select_from(
        pitches.select(*PITCH_KEY, *REVISABLE_COLUMNS)
    )
    initial_states = materialize(
        deduplicate_pitches(revised_pitches, REVISABLE_COLUMNS).withColumn(
            "matched", F.lit(True)
        )
    )
    states = initial_states.unionByName(revisions, allowMissingColumns=True)
    previous_states = states.withColumnsRenamed(
        {name: f"old_{short_name}" for name, short_name in _SHORT_NAMES.items()}
    )
    next_revisions = revisions.select(
        *PITCH_KEY, *_REVISION_ORDER, F.col("revised_at").alias("superseded_at")
    )
    audit_trail = as_of_join(
        revisions,
        PITCH_KEY,
        _REVISION_ORDER,
        Lookup(previous_states, inclusive=False, per_column=True),
        Lookup(next_revisions, forward=True, inclusive=False),
        number_as="version_no",
    )

    old_values = [F.col(f"old_{short_name}") for short_name in _SHORT_NAMES.values()]
    new_values = [
        F.coalesce(name, f"old_{short_name}").alias(f"new_{short_name}")
        for name, short_name in _SHORT_NAMES.items()
    ]
    return audit_trail.select(
        "revision_id",
        *PITCH_KEY,
        F.col("version_no").cast("int"),
        "revised_at",
        "superseded_at",
        F.isnotnull("matched").alias("matched"),
        *(value for pair in zip(old_values, new_values, strict=True) for value in pair),
        (F.struct(*old_values) != F.struct(*new_values)).alias("changed"),
    )


def compare_pitch_tables(old_df: DataFrame, new_df: DataFrame) -> TableComparison:
    """Diff two versions of a pitch table, treating NaN as null. Only at-bats whose checksums differ are compared in full."""
    at_bat_keys = [
        name for name in (*APPEARANCE_KEY, "at_bat_number") if name in old_df.columns
    ]
    return TableComparison(
        replace_nans_with_nulls(old_df),
        replace_nans_with_nulls(new_df),
        near=at_bat_keys,
    )
