"""Column expressions that classify stays into cohorts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

# Triage levels (1 is most severe), the high-acuity subset, and the maximum length of a normal stay in minutes.
ACUITY_LEVELS = (1, 2, 3, 4, 5)
HIGH_ACUITY = (1, 2)
NORMAL_STAY_MINUTES = 500

# Maps (acuity group, length-of-stay group) to a zone.
ZONES = {
    ("High", "Normal"): "Q1",
    ("Low", "Normal"): "Q2",
    ("Low", "Prolonged"): "Q3",
    ("High", "Prolonged"): "Q4",
}


def classify_length_of_stay(
    los_min: Column, threshold: float = NORMAL_STAY_MINUTES
) -> Column:
    """Return 'Normal' at or below the threshold, else 'Prolonged'. A null length (open stay) is 'Prolonged'."""
    return when(los_min <= threshold, "Normal").otherwise("Prolonged")


def classify_acuity(acuity: Column, high_levels: Sequence[int] = HIGH_ACUITY) -> Column:
    """Return 'High' if the acuity is in `high_levels`, else 'Low'."""
    return when(acuity.isin(*high_levels), "High").otherwise("Low")


def classify_zone(acuity_label: Column, los_label: Column) -> Column:
    """Return the quadrant ('Q1' to 'Q4') for the acuity and length-of-stay labels, or null for unknown labels."""
    return coalesce(
        *[
            when((acuity_label == acuity) & (los_label == los), zone)
            for (acuity, los), zone in ZONES.items()
        ]
    )
