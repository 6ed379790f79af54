"""Date and time expressions.

Exports carry dates as text. A text parses only when it is an ISO date-time
``YYYY-MM-DD HH:MM:SS`` (a ``T`` may replace the space) or a bare date
``YYYY-MM-DD`` (read as midnight) that names a real calendar time. Anything
else, such as blanks, ``N/A``, ``0000-00-00 00:00:00``, impossible days like
``2022-02-30``, day-first text or padded text, becomes NULL. Each row is
parsed on its own, so the result never depends on other rows. Exports with
another layout need it stated, as a Spark date-time pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: ISO date, optionally followed by a time after ' ' or 'T'.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

SECONDS_PER_DAY = 86400
EPOCH = "1970-01-01 00:00:00"


def is_date_column(name: str) -> bool:
    """A column holds dates when its lower-cased name contains 'date' or 'timestamp'."""
    lowered = name.lower()
    return "date" in lowered or "timestamp" in lowered


def parse_timestamp(text: Column, layout: str | None = None) -> Column:
    """Parse export text into ``timestamp_ntz``; NULL when the text is not a valid time.

    The layout is checked by a regular expression first; ``try_cast`` then
    rejects impossible calendar values without raising under ANSI mode.
    Values that already are timestamps or dates are converted as they are.

    With a ``layout`` such as ``dd/MM/yyyy``, only texts of that layout parse.
    They are read as UTC and counted from the epoch, so that no clock change
    of the session's time zone shifts them.
    """
    if layout:
        utc = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{layout} Z"))
        return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros(utc) / F.lit(1_000_000).cast("decimal(7,0)"))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def month_bucket(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp without zone."""
    return F.date_format(ts, "yyyy-MM")


def elapsed_days(start: Column, end: Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole 24-hour days, rounded down.

    23:00 to 01:00 the next day gives 0; 12:00 to 11:00 the same day gives -1.
    The difference of two ``timestamp_ntz`` values is a zone-free interval,
    so daylight-saving rules of the session time zone play no part.
    """
    seconds = (end - start).cast("interval second").cast("decimal(24,6)")
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("long")
