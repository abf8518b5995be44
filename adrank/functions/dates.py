"""Day parsing and run cutoffs.

Log rows carry their day as text. A row has a day only when the text is a real
calendar date written ``YYYY-MM-DD``, alone or followed by ``T`` or one space
and a ``HH:MM:SS`` time of day. Anything else (``31/10/2025``, ``2025-11-31``,
``NaT``, empty, null) has no day.

The daily run for day D starts at 01:00 UTC on D + 1; rows that landed
(``logged_at``) at or after that instant were not visible to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of the day text: an ISO date, optionally with a time of day. Nothing
# may follow, not even the line break that $ would let pass.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?(?![\s\S])"

# Hour of the day after D at which the daily run for D starts (UTC).
RUN_HOUR_UTC = 1

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``'YYYY-MM-DD'`` or a ``date`` and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_day(c: str | Column = "date") -> Column:
    """Day of a log row, or null when the text is not a valid day.

    The calendar is checked with a strict ``try_to_date`` (which rejects
    ``2025-11-31``), so malformed text gives null instead of failing under
    ANSI mode. Most values are a bare ten-character date; for those the strict
    ``yyyy-MM-dd`` parser alone decides, since it accepts exactly four ASCII
    digits, a dash, two digits, a dash and two digits. Only longer values pay
    for the regular expression that checks the time of day.
    """
    c = _col(c)
    return F.when(F.length(c) == 10, F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(DAY_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


def stored_rec_date(c: str | Column = "fecha_recom") -> Column:
    """Recommendation date of a stored history row: its first ten characters.

    Older rows hold ``YYYY-MM-DD 00:00:00`` and newer ones ``YYYY-MM-DD``.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def day_text_prefilter(day: str | dt.date, c: str | Column = "date") -> Column:
    """Cheap filter on the raw text that every row of ``day`` passes.

    ``startswith`` reaches the Parquet reader as a pushed filter, so row
    groups of other days are skipped; ``parse_log_day`` still decides.
    """
    return _col(c).startswith(as_date(day).isoformat())


def day_text_range_prefilter(
    first: str | dt.date | None, last: str | dt.date | None, c: str | Column = "date"
) -> Column:
    """Text range holding every row whose day lies in ``[first, last]``.

    ISO text sorts like the dates it names, so plain string bounds are
    correct and can be pushed down to the Parquet scan.
    """
    c = _col(c)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (c >= F.lit(as_date(first).isoformat()))
    if last is not None:
        cond = cond & (c < F.lit((as_date(last) + dt.timedelta(days=1)).isoformat()))
    return cond


def cutoff_instant(day: str | dt.date) -> dt.datetime:
    """The instant the daily run for ``day`` starts: D + 1 at 01:00 UTC."""
    d = as_date(day) + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day, RUN_HOUR_UTC, tzinfo=dt.timezone.utc)


def before_cutoff(day: str | Column = "day", logged_at: str | Column = "logged_at") -> Column:
    """True when the row landed before its own day's run started.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    day_c, ts = _col(day), _col(logged_at)
    cutoff_micros = (F.unix_date(day_c).cast("long") + 1) * MICROS_PER_DAY + RUN_HOUR_UTC * MICROS_PER_HOUR
    return F.unix_micros(ts) < cutoff_micros


def cutoff_timestamp(day: str | Column = "day") -> Column:
    """Per-row cutoff instant (D + 1 at 01:00 UTC) as a timestamp column."""
    day_c = _col(day)
    micros = (F.unix_date(day_c).cast("long") + 1) * MICROS_PER_DAY + RUN_HOUR_UTC * MICROS_PER_HOUR
    return F.timestamp_micros(micros)


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Array of the days from ``start`` to ``end``, both included; empty when start > end.

    ``sequence`` alone would count down in that case.
    """
    s, e = _col(start), _col(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def utc_date_of(ts: str | Column = "logged_at") -> Column:
    """Calendar date (UTC) of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def drop_day(ts: str | Column = "logged_at") -> Column:
    """The day whose run is the first to see a row that landed at ``ts``: its run starts the next day at 01:00 UTC."""
    return F.date_from_unix_date(F.floor((F.unix_micros(_col(ts)) - MICROS_PER_HOUR) / F.lit(MICROS_PER_DAY)).cast("int"))
