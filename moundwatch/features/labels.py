"""The fatigue label: whether the pitches that follow show both slower fastballs and more hard contact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwatch.functions.pitch_values import (
    fastball_speed,
    is_fastball,
    is_hard_contact,
)
from moundwatch.operators.sequences import Sequences
from moundwatch.operators.trailing import frame_rate, trailing_rate
from moundwatch.schema import LABEL_COLUMN
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings

# Floating-point tolerance for comparing mean speeds, so that summation order cannot flip a label.
SPEED_TOLERANCE = 1e-9


def lookahead_columns(
    appearances: Sequences, settings: FeatureSettings = FEATURE_DEFAULTS
) -> dict[str, Column]:
    """Return pitch count, fastball count, mean fastball speed and hard-contact rate over the next `horizon` pitches."""

    def count_over_horizon(count_expr: Column) -> Column:
        return appearances.whole_number_total(count_expr, 1, settings.horizon).cast(
            "int"
        )

    return {
        "future_pitches": count_over_horizon(F.count("*")),
        "future_fastballs": count_over_horizon(F.count_if(is_fastball(settings))),
        "future_fb_velocity": F.avg(fastball_speed(settings)).over(
            appearances.following(settings.horizon)
        ),
        "future_hc_rate": frame_rate(
            appearances, is_hard_contact(settings), 1, settings.horizon
        ),
    }


def label_inputs(
    appearances: Sequences, settings: FeatureSettings = FEATURE_DEFAULTS
) -> Column:
    """Return a struct of the label's inputs: `lookahead_columns`, fastball baseline and current hard-contact rate."""
    fields = lookahead_columns(appearances, settings) | {
        "baseline_speed": appearances.head_mean(
            fastball_speed(settings), settings.baseline_pitches
        ),
        "current_hc_rate": trailing_rate(
            appearances, is_hard_contact(settings), settings.window
        ),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def has_speed_drop(
    speed: Column, baseline: Column, settings: FeatureSettings = FEATURE_DEFAULTS
) -> Column:
    """Return whether a mean speed is at least `speed_drop` below its baseline."""
    return speed <= baseline - settings.speed_drop + SPEED_TOLERANCE


def can_be_labelled(
    inputs: Column, settings: FeatureSettings = FEATURE_DEFAULTS
) -> Column:
    """Return whether the lookahead window is full, has enough fastballs, and both fastball speeds are non-null."""
    return (
        (inputs["future_pitches"] == settings.horizon)
        & (inputs["future_fastballs"] >= settings.min_fastballs)
        & F.isnotnull(inputs["future_fb_velocity"] - inputs["baseline_speed"])
    )


def is_fatigued(inputs: Column, settings: FeatureSettings = FEATURE_DEFAULTS) -> Column:
    """Compute the label (1 or 0) from the `label_inputs` struct of a pitch that can be labelled.

    Speed is compared with the early-game baseline, while hard contact is compared with the current trailing rate.
    If either rate is null, the label is 0.
    """
    speed_dropped = has_speed_drop(
        inputs["future_fb_velocity"], inputs["baseline_speed"], settings
    )
    hard_contact_increased = (
        inputs["future_hc_rate"] >= inputs["current_hc_rate"] + settings.contact_rise
    )
    return F.when(speed_dropped & hard_contact_increased, 1).otherwise(0)


def with_label(
    appearances: Sequences,
    settings: FeatureSettings = FEATURE_DEFAULTS,
    label_column: str = LABEL_COLUMN,
) -> Sequences:
    """Add the fatigue label to every pitch: 1, 0, or null if the pitch cannot be labelled."""
    with_inputs = appearances.with_columns(
        {f"{label_column}_evidence": label_inputs(appearances, settings)}
    )
    inputs = F.col(f"{label_column}_evidence")
    return with_inputs.with_columns(
        {
            label_column: F.when(
                can_be_labelled(inputs, settings), is_fatigued(inputs, settings)
            )
        }
    )
