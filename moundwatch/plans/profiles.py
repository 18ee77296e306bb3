"""Build appearance profiles for analyst requests, each with a `request_id`, `game_pk`, `pitcher` and optional `model`."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import (
    HEADER_COLUMNS,
    build_appearance_headers,
    first_pitch_value,
    has_appearance_key,
    number_pitches,
)
from moundwatch.models.store import ModelSource
from moundwatch.operators.groups import fan_out_join
from moundwatch.operators.lookups import (
    KeySet,
    broadcast_if_small,
    broadcast_if_small_with_stats,
)
from moundwatch.plans.scoring import UNFILLED, score_with_named, scoring_features
from moundwatch.plans.warehouse import Warehouse
from moundwatch.schema import (
    APPEARANCE_KEY,
    POSITION_COLUMN,
    PROBABILITY_COLUMN,
    ROW_KEY,
)
from moundwatch.session import run_concurrently
from moundwatch.settings import FEATURE_DEFAULTS, MODEL_NAMES, FeatureSettings

log = logging.getLogger(__name__)

UNANSWERED_REPORT = "unanswered_requests"
_MEASUREMENT_COLUMNS = ("pitch_type", "release_speed", "release_spin_rate")
_PROFILE_FEATURE_COLUMNS = (
    "baseline_velocity",
    "baseline_spin_rate",
    "roll_velocity_mean",
    "velocity_decay",
    "roll_hc_rate",
)


def look_up_appearances(requests: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return each request with its `status` (found, not_found or incomplete), pitch count, player name and game date."""
    headers = build_appearance_headers(
        KeySet.of(requests, APPEARANCE_KEY).select_from(pitches)
    )
    status = (
        F.when(~has_appearance_key(), "incomplete")
        .when(F.isnull("total_pitches"), "not_found")
        .otherwise("found")
    )
    return requests.join(
        broadcast_if_small(headers), list(APPEARANCE_KEY), "left"
    ).select(
        "request_id",
        *APPEARANCE_KEY,
        status.alias("status"),
        F.coalesce("total_pitches", F.lit(0)).alias("total_pitches"),
        *HEADER_COLUMNS,
    )


def appearance_profiles(
    requests: DataFrame,
    pitches: DataFrame,
    source: ModelSource,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Return one row per request and pitch with its measurements, baseline comparisons and fatigue probability.

    There is no minimum appearance length. Features are computed once per appearance regardless of how many requests
    reference it, and only the requested models score it.
    """
    valid_requests = _with_default_model(requests, source).filter(
        has_appearance_key() & F.col("model").isin(*MODEL_NAMES)
    )
    valid_requests, n_requests, model_names, *game_pk_bounds = (
        broadcast_if_small_with_stats(
            valid_requests.select("request_id", "model", *APPEARANCE_KEY),
            F.count("*"),
            F.collect_set("model"),
            F.min("game_pk"),
            F.max("game_pk"),
        )
    )
    loaders = {name: partial(source.load, name) for name in sorted(model_names)}
    models = dict(
        zip(
            loaders,
            run_concurrently(requests.sparkSession, loaders.values()),
            strict=True,
        )
    )

    appearances = number_pitches(
        KeySet(valid_requests.select(*APPEARANCE_KEY), *game_pk_bounds).select_from(
            pitches
        ),
        settings,
    )
    appearances = appearances.with_columns(
        {name: first_pitch_value(appearances, name) for name in HEADER_COLUMNS}
    )
    features = scoring_features(
        appearances,
        list(models.values()),
        [*HEADER_COLUMNS, *_MEASUREMENT_COLUMNS],
        settings,
        _PROFILE_FEATURE_COLUMNS,
    )
    output_columns = [*ROW_KEY, *HEADER_COLUMNS, *_MEASUREMENT_COLUMNS]
    join_keys = ["model", *APPEARANCE_KEY]
    requested_features = features.join(
        valid_requests.select(join_keys).distinct(), list(APPEARANCE_KEY)
    )
    profiles = fan_out_join(
        score_with_named(requested_features, models, [*output_columns, UNFILLED]),
        valid_requests,
        join_keys,
        n_requests,
    )
    return profiles.select(
        "request_id", "model", *output_columns, f"{UNFILLED}.*", PROBABILITY_COLUMN
    )


def write_profiles(
    requests: DataFrame,
    pitches: DataFrame,
    source: ModelSource,
    warehouse: Warehouse,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Write `appearance_profiles` and return the stored table. Requests without a profile are reported with a reason."""
    warehouse.profiles.overwrite(
        appearance_profiles(requests, pitches, source, settings)
    )
    profiles = warehouse.profiles.read()

    reason_expr = F.when(~has_appearance_key(), "missing_id").when(
        ~F.col("model").isin(*MODEL_NAMES), "unknown_model"
    )
    unmatched_requests = _with_default_model(requests, source).join(
        profiles.filter(F.col(POSITION_COLUMN) == 1), "request_id", "anti"
    )
    report = warehouse.reports.write(
        UNANSWERED_REPORT,
        unmatched_requests.withColumn("reason", reason_expr.otherwise("no_pitches")),
    )
    for reason, n_requests in sorted(report.groupBy("reason").count().collect()):
        log.warning("%d requests got no profile: %s", n_requests, reason)
    return profiles


def _with_default_model(requests: DataFrame, source: ModelSource) -> DataFrame:
    requested_model = F.col("model") if "model" in requests.columns else F.lit(None)
    return requests.withColumn(
        "model", F.coalesce(requested_model, F.lit(source.default_name()))
    )
