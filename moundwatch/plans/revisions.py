"""Merge source revisions into the stored pitches and recompute the affected features.

A revision updates only its non-null columns. For each column the latest revision wins, ordered by `revised_at` and
then `revision_id`, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators.groups import find_oversized_groups
from moundwatch.operators.lookups import (
    KeySet,
    broadcast_if_small,
    split_by_bloom_filter,
)
from moundwatch.plans.feature_table import labelled_features
from moundwatch.schema import APPEARANCE_KEY, PITCH_KEY, REVISABLE_COLUMNS, USED_COLUMNS
from moundwatch.session import run_concurrently, materialize
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings
from moundwatch.sources.merging import MergeTable


def compact_revisions(revisions: DataFrame) -> DataFrame:
    """Return one row per revised pitch, with its latest values, revision count and last revision time in `correction`."""
    ordering = F.struct("revised_at", "revision_id")
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), ordering)).alias(name)
        for name in REVISABLE_COLUMNS
    ]
    audit_columns = [
        F.count("*").alias("n_revisions"),
        F.max("revised_at").alias("last_revised_at"),
    ]
    return (
        replace_nans_with_nulls(revisions)
        .groupBy(*PITCH_KEY)
        .agg(F.struct(*latest_values, *audit_columns).alias("correction"))
    )


def apply_corrections(
    pitches: DataFrame, corrections: DataFrame, mostly_revised: bool = False
) -> DataFrame:
    """Overwrite values in `pitches` with the non-null corrections produced by `compact_revisions`.

    The join shuffles its input when there are many corrections. Unless `mostly_revised` is set, a Bloom filter lets
    pitches without a correction bypass the join.
    """
    if not mostly_revised:
        candidates, unrevised = split_by_bloom_filter(
            pitches, corrections.select(*PITCH_KEY)
        )
        return unrevised.unionByName(
            apply_corrections(candidates, corrections, mostly_revised=True)
        )
    fields = corrections.schema["correction"].dataType.names
    coalesce_exprs = {
        name: f"coalesce(correction.{name}, {name}) AS {name}" for name in fields
    }
    joined = pitches.join(corrections, list(PITCH_KEY), "left")
    return joined.selectExpr(
        *(coalesce_exprs.get(name, name) for name in pitches.columns)
    )


class PitchStore:
    """A pitch table with idempotent, order-independent merging of revisions.

    Merges are copy-on-write: files containing a revised pitch are rewritten with values derived from that pitch's full
    revision log. The table is therefore always current, and reads need no join.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.pitches = MergeTable(spark, f"{root}/pitches")
        self.log = MergeTable(spark, f"{root}/revisions")
        self.unmatched = MergeTable(spark, f"{root}/unmatched_revisions")
        self._spark = spark

    def load(self, pitches: DataFrame) -> None:
        """Overwrite the table with the deduplicated pitches, sorted by key and marked as unrevised."""
        # Range partitioning co-locates duplicates, so they need a separate shuffle only if a group is too large for one task.
        if find_oversized_groups(pitches, APPEARANCE_KEY) is None:
            partitioned = (
                replace_nans_with_nulls(pitches)
                .repartitionByRange(*PITCH_KEY)
                .distinct()
            )
        else:
            partitioned = (
                replace_nans_with_nulls(pitches)
                .distinct()
                .repartitionByRange(*PITCH_KEY)
            )
        audit_defaults = {
            "n_revisions": F.lit(0).cast("bigint"),
            "last_revised_at": F.lit(None).cast("timestamp_ntz"),
        }
        self.pitches.overwrite_in_order(
            partitioned.withColumns(audit_defaults), PITCH_KEY
        )

    def merge(self, revisions: DataFrame) -> None:
        """Apply revisions to the stored pitches, and append those with no matching pitch to the unmatched table."""
        revisions = replace_nans_with_nulls(revisions)
        revised_keys = KeySet.of(revisions, PITCH_KEY)
        _, matched_pitches = run_concurrently(
            self._spark,
            [
                lambda: self.log.append_new(revisions, ["revision_id"], revised_keys),
                lambda: materialize(self.pitches.find(revised_keys)),
            ],
        )
        unmatched = revisions.join(matched_pitches, list(PITCH_KEY), "anti").select(
            *revisions.columns
        )
        corrected = apply_corrections(
            matched_pitches,
            compact_revisions(self.log.find(revised_keys)),
            mostly_revised=True,
        )
        run_concurrently(
            self._spark,
            [
                lambda: self.unmatched.append_new(
                    unmatched, ["revision_id"], revised_keys
                ),
                lambda: self.pitches.replace_groups(revised_keys, corrected),
            ],
        )

    def read(self) -> DataFrame:
        """Return the current pitches, including `n_revisions` and `last_revised_at`."""
        return self.pitches.read()


def refresh_features(
    table: MergeTable,
    pitches: DataFrame,
    revisions: DataFrame,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Incrementally update a stored feature table with all `revisions` of the `pitches` it was built from.

    Only appearances with a revised pitch are recomputed. All of their stored rows are replaced, since a correction
    can add or remove labels. Returns the updated table, with those rows flagged as `refreshed`.
    """
    affected_keys, recomputed = _recompute_revised_appearances(
        pitches, revisions, settings
    )
    table.replace_groups(affected_keys, recomputed.withColumn("refreshed", F.lit(True)))

    stored = table.read()
    return stored.withColumn(
        "refreshed",
        F.isnotnull("refreshed") if "refreshed" in stored.columns else F.lit(False),
    )


def revised_features(
    features: DataFrame,
    pitches: DataFrame,
    revisions: DataFrame,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Return `features`, a projection of the `labelled_features` of `pitches`, with all `revisions` applied.

    Features depend only on their own appearance, so only appearances with a revised pitch are recomputed.
    """
    required_columns = [
        name
        for name in pitches.columns
        if name in USED_COLUMNS or name in features.columns
    ]
    affected_keys, recomputed = _recompute_revised_appearances(
        pitches.select(*required_columns), revisions, settings
    )
    return affected_keys.remove_from(features).unionByName(
        materialize(recomputed.select(*features.columns))
    )


def _recompute_revised_appearances(
    pitches: DataFrame, revisions: DataFrame, settings: FeatureSettings
) -> tuple[KeySet, DataFrame]:
    """Return the keys of appearances with a revised pitch, and their recomputed features and labels."""
    corrections = broadcast_if_small(compact_revisions(revisions))
    # Matching, correcting and numbering each scan their input, so filter and materialize the candidate appearances once.
    candidates = materialize(
        KeySet.of(corrections, APPEARANCE_KEY).select_from(pitches)
    )
    affected_keys = KeySet.of(
        candidates.join(corrections, list(PITCH_KEY), "semi"), APPEARANCE_KEY
    )
    return affected_keys, labelled_features(
        apply_corrections(affected_keys.select_from(candidates), corrections), settings
    )
