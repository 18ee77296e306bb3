"""Compare each appearance with the same pitcher's other appearances.

The fatigue features compare a pitch with the start of its own appearance. They cannot detect fatigue that is present
from the first pitch, and they have no baseline when tracking data for the early pitches is missing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import number_pitches
from moundwatch.features.windows import BASELINE_SOURCE_COLUMNS, with_features
from moundwatch.functions.numbers import round_for_ranking
from moundwatch.operators.as_of import Lookup, as_of_join
from moundwatch.operators.sequences import LENGTH_COL
from moundwatch.operators.time_frames import TimeFrame, with_time_frames
from moundwatch.plans.workload import WORKLOAD_SPANS
from moundwatch.schema import APPEARANCE_KEY, POSITION_COLUMN
from moundwatch.session import materialize
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings

# These baselines depend on the pitcher rather than the batters, so they are comparable across games.
ARM_BASELINES = (
    "baseline_velocity",
    "baseline_velocity_fb",
    "baseline_velocity_os",
    "baseline_spin_rate",
)
MAX_BASELINE_FILL_DAYS = 28
_PITCHER_DAY_KEYS = ("pitcher", "game_date")


def summarize_outings(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return one row per appearance with `total_pitches`, the `ARM_BASELINES` and its last window's `final_velocity_fb`.

    The whole appearance is attributed to the `game_date` of its first pitch. The result is materialized, so `pitches`
    is scanned only once.
    """
    numbered = with_features(
        number_pitches(pitches, settings), settings, names=()
    ).rows()
    in_baseline = F.col(POSITION_COLUMN) <= settings.baseline_pitches
    in_last_window = F.col(POSITION_COLUMN) > F.col(LENGTH_COL) - settings.window
    summaries = numbered.groupBy(*APPEARANCE_KEY).agg(
        F.min_by("game_date", POSITION_COLUMN).alias("game_date"),
        F.count("*").alias("total_pitches"),
        *(
            F.avg(F.when(in_baseline, F.col(BASELINE_SOURCE_COLUMNS[name]))).alias(name)
            for name in ARM_BASELINES
        ),
        F.avg(F.when(in_last_window, F.col("fastball_speed"))).alias(
            "final_velocity_fb"
        ),
    )
    return materialize(summaries)


def pregame_readiness(
    outings: DataFrame,
    spans: tuple[int, int] = WORKLOAD_SPANS,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Compute prior workload, rest and opening velocity for each row of `summarize_outings`.

    History comes from earlier days only. `prior_pitches_<n>d` counts the pitches in the short and long lookback
    windows, and `load_ratio` is the ratio of their daily averages. `usual_velocity_fb` is the mean fastball baseline
    of the appearances in the long window. `starts_slow` is true if the appearance's own baseline is at least
    `settings.speed_drop` below that, and null if either is unknown. The previous outing is the latest one on an
    earlier day, with no lookback limit; same-day ties go to the highest `game_pk`.
    """
    short_span, long_span = spans
    if not 1 <= short_span < long_span:
        raise ValueError(
            "Give a short span of at least one day, and then a longer one."
        )
    daily_totals = outings.groupBy(*_PITCHER_DAY_KEYS).agg(
        F.sum("total_pitches").alias("day_pitches"),
        F.sum("baseline_velocity_fb").alias("day_speeds"),
        F.count("baseline_velocity_fb").alias("day_baselines"),
    )
    workload_frames = {
        f"prior_pitches_{span}d": TimeFrame(F.sum("day_pitches"), span, lag=1)
        for span in spans
    }
    frames = workload_frames | {
        name: TimeFrame(F.sum(f"day_{name}"), long_span, lag=1)
        for name in ("speeds", "baselines")
    }
    prior_totals = with_time_frames(
        daily_totals, ["pitcher"], F.unix_date("game_date"), frames
    ).select(*_PITCHER_DAY_KEYS, *frames)
    previous_outings = outings.selectExpr(
        *_PITCHER_DAY_KEYS,
        "game_pk AS previous_game_pk",
        "game_date AS previous_date",
        "total_pitches AS previous_pitches",
        "final_velocity_fb - baseline_velocity_fb AS previous_fb_decay",
    )
    current_outings = outings.select(
        *APPEARANCE_KEY, "game_date", "baseline_velocity_fb"
    )
    joined = as_of_join(
        current_outings,
        ["pitcher"],
        ["game_date"],
        Lookup(prior_totals),
        Lookup(previous_outings, inclusive=False),
    )

    short_load, long_load = map(F.zeroifnull, workload_frames)
    usual_velocity = F.try_divide("speeds", "baselines")
    return joined.select(
        *current_outings.columns,
        usual_velocity.alias("usual_velocity_fb"),
        (
            round_for_ranking(usual_velocity - F.col("baseline_velocity_fb"))
            >= settings.speed_drop
        ).alias("starts_slow"),
        *(F.zeroifnull(name).alias(name) for name in workload_frames),
        F.try_divide(short_load * long_span, long_load * short_span).alias(
            "load_ratio"
        ),
        "previous_game_pk",
        (F.datediff("game_date", "previous_date") - 1).alias("rest_days"),
        "previous_pitches",
        "previous_fb_decay",
    )


def fill_missing_baselines(
    outings: DataFrame, max_days: int = MAX_BASELINE_FILL_DAYS
) -> DataFrame:
    """Impute each missing `ARM_BASELINES` value of `summarize_outings` from the pitcher's nearest day that has one.

    The fill value is the mean over that day's appearances. The source may be the same day or up to `max_days` before
    or after, and ties go to the earlier day. `<baseline>_from` is the source date, or null if nothing was imputed.
    This looks ahead in time, so it is for backfilling history only and would leak future data into a forecast.
    """
    if max_days < 0:
        raise ValueError("Baselines can only be borrowed across 0 or more days.")
    daily_means = outings.groupBy(*_PITCHER_DAY_KEYS).agg(
        *(F.avg(name).alias(name) for name in ARM_BASELINES)
    )
    dated_baselines = [
        F.when(F.isnotnull(name), F.struct("game_date", name)).alias(f"near_{name}")
        for name in ARM_BASELINES
    ]
    tolerance = F.make_dt_interval(F.lit(max_days))
    nearest_lookup = Lookup(
        daily_means.select(*_PITCHER_DAY_KEYS, *dated_baselines),
        per_column=True,
        within=tolerance,
        nearest=True,
    )
    filled_columns = []
    for name in ARM_BASELINES:
        fallback = F.when(F.isnull(name), F.col(f"near_{name}"))
        filled_columns += [
            F.coalesce(name, fallback[name]).alias(name),
            fallback["game_date"].alias(f"{name}_from"),
        ]
    return as_of_join(outings, ["pitcher"], ["game_date"], nearest_lookup).select(
        *APPEARANCE_KEY, "game_date", *filled_columns
    )
