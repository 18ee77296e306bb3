"""Per-pitch flags and values used to build the window features.

Each is defined once in SQL and exposed both as a column expression here and as a SQL function for analysts' queries.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwatch.settings import FeatureSettings


class Formula(NamedTuple):
    """A SQL expression over the pitch columns in `inputs`. NaN must already be replaced with null in those columns."""

    inputs: tuple[str, ...]
    sql: str
    meaning: str


def pitch_formulas(settings: FeatureSettings) -> dict[str, Formula]:
    """Return all per-pitch formulas by name. The null policy determines a flag's value for missing measurements."""
    fastball_codes = ", ".join(map(string_literal, settings.fastball_codes)) or "NULL"
    (min_angle, max_angle), (zone_bottom, zone_top) = (
        settings.barrel_angles,
        settings.zone_heights,
    )
    barrel_sql = f"launch_speed >= {settings.barrel_speed}D AND launch_angle BETWEEN {min_angle}D AND {max_angle}D"
    zone_sql = f"abs(plate_x) <= {settings.zone_half_width}D AND plate_z BETWEEN {zone_bottom}D AND {zone_top}D"
    return {
        "is_fb": Formula(
            ("pitch_type",),
            f"coalesce(pitch_type IN ({fastball_codes}), false)",
            "True for a fastball code; an unknown or missing code counts as offspeed.",
        ),
        "is_hard_contact": Formula(
            ("launch_speed",),
            _nullable_flag_sql(
                f"launch_speed >= {settings.hard_contact_speed}D", settings
            ),
            "1 for a ball hit hard, 0 for any other measured contact.",
        ),
        "fallback_barrel": Formula(
            ("launch_speed", "launch_angle"),
            _flag_sql(barrel_sql),
            "1 for a ball hit very hard at the best angle, else 0.",
        ),
        "is_line_drive": Formula(
            ("bb_type",),
            _flag_sql("bb_type = 'line_drive'"),
            "1 for a line drive, else 0.",
        ),
        "is_strike": Formula(
            ("type",),
            _flag_sql("type = 'S'"),
            "1 for a strike that was not put in play, else 0.",
        ),
        "in_zone": Formula(
            ("plate_x", "plate_z"),
            _nullable_flag_sql(zone_sql, settings),
            "1 inside a fixed strike zone, 0 if a known coordinate is outside.",
        ),
        "movement_mag": Formula(
            ("pfx_x", "pfx_z"),
            "sqrt(pfx_x * pfx_x + pfx_z * pfx_z)",
            "The length of the movement, in feet.",
        ),
        "xwoba_fill": Formula(
            ("estimated_woba_using_speedangle",),
            "coalesce(estimated_woba_using_speedangle, 0D)",
            "The expected worth of a ball in play, 0 without one.",
        ),
    }


def pitch_values(settings: FeatureSettings) -> dict[str, Column]:
    """Return the `pitch_formulas` as column expressions."""
    return {
        name: F.expr(formula.sql) for name, formula in pitch_formulas(settings).items()
    }


def is_fastball(settings: FeatureSettings) -> Column:
    """Return true for fastball pitch types. Unknown or null types count as offspeed."""
    return F.expr(pitch_formulas(settings)["is_fb"].sql)


def fastball_speed(settings: FeatureSettings) -> Column:
    """Return the release speed for fastballs. Other pitches yield null so they still count toward the window frame."""
    return F.when(is_fastball(settings), F.col("release_speed"))


def offspeed_speed(settings: FeatureSettings) -> Column:
    """Return the release speed for non-fastballs, or null for fastballs."""
    return F.when(~is_fastball(settings), F.col("release_speed"))


def is_hard_contact(settings: FeatureSettings) -> Column:
    """Return 1 for a hard-hit ball, else 0. Missing measurements follow the null policy."""
    return F.expr(pitch_formulas(settings)["is_hard_contact"].sql)


def fallback_barrel(settings: FeatureSettings) -> Column:
    """Return 1 if launch speed and angle meet the barrel thresholds. Used when the source has no barrel flag."""
    return F.expr(pitch_formulas(settings)["fallback_barrel"].sql)


def string_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _flag_sql(condition: str) -> str:
    return f"CASE WHEN {condition} THEN 1D ELSE 0D END"


def _nullable_flag_sql(condition: str, settings: FeatureSettings) -> str:
    return (
        f"CAST({condition} AS double)"
        if settings.null_policy == "skip"
        else _flag_sql(condition)
    )
