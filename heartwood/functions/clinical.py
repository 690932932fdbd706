"""BMI, blood-pressure and risk rules. They are educational and not meant for diagnosis.

Every rule returns null for a missing number, so that it is never mistaken for the highest or lowest category.
"""

from collections.abc import Sequence
from functools import reduce
from operator import ge, gt, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when

from heartwood.functions.columns import map_lookup
from heartwood.functions.numeric import (
    bucket_label,
    clamp,
    finite,
    is_finite,
    round_half_even,
)


class PressureCategory(NamedTuple):
    """A blood-pressure category with its display severity and risk uplift."""

    status: str
    severity: str
    uplift: float
    note: str


# Blood-pressure categories, most severe first.
CRISIS = PressureCategory(
    "Hypertensive Crisis",
    "error",
    0.30,
    "A reading this high needs a doctor right away.",
)
STAGE_2 = PressureCategory(
    "High Blood Pressure (Stage 2)",
    "warning",
    0.20,
    "Book a visit to discuss treatment.",
)
STAGE_1 = PressureCategory(
    "High Blood Pressure (Stage 1)",
    "warning",
    0.10,
    "Measure again and tell your doctor.",
)
ELEVATED = PressureCategory(
    "Elevated", "info", 0.05, "More movement and less salt can bring this down."
)
NORMAL = PressureCategory("Normal", "success", 0.0, "This reading calls for no action.")
PRESSURE_CATEGORIES = (CRISIS, STAGE_2, STAGE_1, ELEVATED, NORMAL)

# Lower bounds of the above-normal categories, in mmHg: (comparison operator, systolic, optional diastolic).
PRESSURE_THRESHOLDS = {
    CRISIS: (gt, 180, 120),
    STAGE_2: (ge, 140, 90),
    STAGE_1: (ge, 130, 80),
    ELEVATED: (ge, 120),
}

# Exclusive upper bound of each bucket. Values at or above the last bound are High (risk) or Obese (BMI).
RISK_THRESHOLDS = {"Low": 0.30, "Moderate": 0.50}
RISK_LEVELS = (*RISK_THRESHOLDS, "High")
BMI_THRESHOLDS = {"Underweight": 18.5, "Normal": 25.0, "Overweight": 30.0}
BMI_METER_FULL_SCALE = 40.0
MIN_HEIGHT_METRES = 0.01

# Probability uplift per Low marker, and the cap on their total.
LOW_MARKER_STEP = 0.02
LOW_MARKER_MAXIMUM = 0.04

# Display labels for the two classes.
POSITIVE_LABEL = "Heart disease risk"
NEGATIVE_LABEL = "No heart disease risk"


def bmi_feature(height_cm: Column, weight_kg: Column) -> Column:
    """Compute BMI as a model feature: rounded to two decimals, and null if undefined or not finite."""
    height_m = height_cm / 100.0
    return finite(round_half_even(try_divide(weight_kg, height_m * height_m), 2))


def reported_bmi(height_cm: Column, weight_kg: Column) -> Column:
    """Compute the user-facing BMI: unrounded, with height clamped to at least one centimetre."""
    height_m = greatest(height_cm / 100.0, lit(MIN_HEIGHT_METRES))
    return when(is_finite(height_cm), finite(weight_kg / (height_m * height_m)))


def bmi_status(bmi: Column) -> Column:
    """Classify BMI as Underweight, Normal, Overweight or Obese."""
    return bucket_label(bmi, BMI_THRESHOLDS, "Obese")


def percent_of_scale(value: Column, full_scale: float) -> Column:
    """Return the value as a percentage of ``full_scale``, clamped to [0, 100]."""
    return clamp(value / full_scale * 100.0, 0.0, 100.0)


def pressure_status(systolic: Column, diastolic: Column) -> Column:
    """Return the most severe category that either reading reaches in whole mmHg, or null if either is missing."""
    systolic = systolic.try_cast("bigint")
    diastolic = diastolic.try_cast("bigint")
    status = when(systolic.isNull() | diastolic.isNull(), None)
    for category, (compare, *thresholds) in PRESSURE_THRESHOLDS.items():
        status = status.when(
            reduce(or_, map(compare, (systolic, diastolic), thresholds)),
            category.status,
        )
    return status.otherwise(NORMAL.status)


def pressure_severity(status: Column) -> Column:
    """Map a status to its display severity: success, info, warning or error."""
    return map_lookup(
        status,
        {cat.status: cat.severity for cat in PRESSURE_CATEGORIES},
        "string",
        "string",
    )


def pressure_note(status: Column) -> Column:
    """Map a status to one sentence of advice."""
    return map_lookup(
        status,
        {cat.status: cat.note for cat in PRESSURE_CATEGORIES},
        "string",
        "string",
    )


def pressure_uplift(status: Column) -> Column:
    """Map a status to its risk uplift, or null if the status is unknown."""
    return map_lookup(
        status,
        {cat.status: cat.uplift for cat in PRESSURE_CATEGORIES},
        "string",
        "double",
    )


def _cap_probability(probability: Column) -> Column:
    return when(probability > 1.0, 1.0).otherwise(probability)


def adjust_for_low_markers(probability: Column, markers: Sequence[Column]) -> Column:
    """Add a small uplift to the probability for each marker that is exactly Low, up to ``LOW_MARKER_MAXIMUM``."""
    n_low_markers = sum(marker.eqNullSafe("Low").cast("int") for marker in markers)
    return _cap_probability(
        probability + least(n_low_markers * LOW_MARKER_STEP, lit(LOW_MARKER_MAXIMUM))
    )


def prediction_confidence(predicted_class: Column, probability: Column) -> Column:
    """Return the probability of the predicted class."""
    return when(predicted_class == 1, probability).when(
        predicted_class != 1, 1.0 - probability
    )


def combined_probability(probability: Column, status: Column) -> Column:
    """Add the blood-pressure uplift to the probability. An unknown status adds nothing."""
    return _cap_probability(probability + coalesce(pressure_uplift(status), lit(0.0)))


def risk_level(probability: Column) -> Column:
    """Classify the unrounded probability as Low, Moderate or High."""
    return bucket_label(probability, RISK_THRESHOLDS, RISK_LEVELS[-1])


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0. Exactly 0.5 is classified as healthy."""
    return (probability > 0.5).cast("bigint")


def risk_label(prediction: Column) -> Column:
    """Map a predicted class to its display label."""
    return when(prediction == 1, POSITIVE_LABEL).when(prediction != 1, NEGATIVE_LABEL)
