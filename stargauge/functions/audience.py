"""Genders and age bands used to compare user demographics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MALE = "M"
FEMALE = "F"


class AgeBand(NamedTuple):
    """An age range from the previous band's upper bound (exclusive) to ``oldest`` (inclusive)."""

    label: str
    oldest: int | None
    mean_column: str


AGE_BANDS = (
    AgeBand("0-18", 18, "avg_0_18"),
    AgeBand("18-35", 35, "avg_18_35"),
    AgeBand("35-50", 50, "avg_35_50"),
    AgeBand("50+", None, "avg_50_plus"),
)


def age_band(age: Column, bands: Sequence[AgeBand] = AGE_BANDS) -> Column:
    """Return the label of the first band that includes ``age``, or null for a null age."""
    return F.coalesce(
        *(
            F.when(
                age.isNotNull() if band.oldest is None else age <= band.oldest,
                band.label,
            )
            for band in bands
        )
    )
