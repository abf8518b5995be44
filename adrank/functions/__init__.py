"""Column expressions shared by every job: day parsing, cutoffs and CTR formulas."""

from adrank.functions.dates import (
    as_date,
    before_cutoff,
    calendar_days,
    cutoff_instant,
    day_text_prefilter,
    day_text_range_prefilter,
    parse_log_day,
    stored_rec_date,
    utc_date_of,
)
from adrank.functions.rates import ctr_ratio, ctr_share

__all__ = [
    "as_date",
    "before_cutoff",
    "calendar_days",
    "ctr_ratio",
    "ctr_share",
    "cutoff_instant",
    "day_text_prefilter",
    "day_text_range_prefilter",
    "parse_log_day",
    "stored_rec_date",
    "utc_date_of",
]
