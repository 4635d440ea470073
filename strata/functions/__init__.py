"""Column expressions shared by the jobs."""

from strata.functions.buckets import age_band, bucketize
from strata.functions.numeric import (
    KM_PER_MILE,
    exact_mean,
    half_away_ratio,
    round_half_away,
    scaled_long,
    scaled_to_double,
)
from strata.functions.temporal import (
    duration_minutes,
    duration_seconds,
    epoch_utc_date,
    epoch_utc_year,
    month_start,
    wallclock_as_utc_instant,
    wallclock_date,
    wallclock_seconds,
)
from strata.functions.text import space_words, split_list

__all__ = [
    "KM_PER_MILE",
    "age_band",
    "bucketize",
    "duration_minutes",
    "duration_seconds",
    "epoch_utc_date",
    "epoch_utc_year",
    "exact_mean",
    "half_away_ratio",
    "month_start",
    "round_half_away",
    "scaled_long",
    "scaled_to_double",
    "space_words",
    "split_list",
    "wallclock_as_utc_instant",
    "wallclock_date",
    "wallclock_seconds",
]
