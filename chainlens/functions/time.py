"""Column functions over zone-less local clock times (``timestamp_ntz``).

Times are handled as wall-clock values with microsecond precision. Nothing here
depends on the session time zone: the time of day and the epoch offset are computed
from the clock fields themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400 * US_PER_SECOND

# The 15-minute trading buckets of the heat map: 26 right-closed periods whose starts
# run from 09:45:00 to 16:00:00, covering (09:45:00, 16:15:00].
FIRST_BUCKET_START_S = 9 * 3600 + 45 * 60
BUCKET_WIDTH_S = 15 * 60
BUCKET_COUNT = 26

# Collection session: strictly between 09:45:30 and 16:15:00, Monday (0) to Friday (4).
SESSION_START_S = 9 * 3600 + 45 * 60 + 30
SESSION_END_S = 16 * 3600 + 15 * 60
SESSION_WEEKDAYS = (0, 1, 2, 3, 4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day_us(ts) -> Column:
    """Microseconds since local midnight of a ``timestamp_ntz`` column."""
    ts = _col(ts)
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal(8,6), fraction included
    return (
        F.hour(ts).cast("long") * 3600 * US_PER_SECOND
        + F.minute(ts).cast("long") * 60 * US_PER_SECOND
        + (seconds * US_PER_SECOND).cast("long")
    )


def epoch_us(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the same zone-less clock."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * US_PER_DAY + time_of_day_us(ts)


def seconds_between(later, earlier) -> Column:
    """Difference of two clock times in seconds, microsecond precision, as double."""
    return (epoch_us(later) - epoch_us(earlier)) / float(US_PER_SECOND)


def bucket_index(
    ts,
    first_start_s: int = FIRST_BUCKET_START_S,
    width_s: int = BUCKET_WIDTH_S,
    count: int = BUCKET_COUNT,
) -> Column:
    """0-based right-closed bucket of a time: start < time of day <= start + width.

    Null when the time lies outside every bucket. This replaces a range join of pulls
    against an interval table with one arithmetic expression.
    """
    tod = time_of_day_us(ts)
    lo = first_start_s * US_PER_SECOND
    hi = (first_start_s + count * width_s) * US_PER_SECOND
    idx = F.floor((tod - lo - 1) / F.lit(width_s * US_PER_SECOND)).cast("int")
    return F.when((tod > lo) & (tod <= hi), idx)


def bucket_label_of(
    index, first_start_s: int = FIRST_BUCKET_START_S, width_s: int = BUCKET_WIDTH_S
) -> Column:
    """'HH:MM:SS' start of the bucket with the given 0-based index column."""
    start = F.lit(first_start_s) + _col(index) * F.lit(width_s)
    return F.format_string(
        "%02d:%02d:%02d", (start / 3600).cast("int"), ((start % 3600) / 60).cast("int"), start % 60
    )


def bucket_labels(
    first_start_s: int = FIRST_BUCKET_START_S,
    width_s: int = BUCKET_WIDTH_S,
    count: int = BUCKET_COUNT,
) -> list[str]:
    """All bucket labels in order, as plain strings."""
    out = []
    for i in range(count):
        s = first_start_s + i * width_s
        out.append(f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}")
    return out


def in_session(
    ts,
    start_s: int = SESSION_START_S,
    end_s: int = SESSION_END_S,
    weekdays=SESSION_WEEKDAYS,
) -> Column:
    """True when start < time of day < end, both strict, on a listed weekday (Monday = 0)."""
    tod = time_of_day_us(ts)
    return (
        (tod > start_s * US_PER_SECOND)
        & (tod < end_s * US_PER_SECOND)
        & F.weekday(F.to_date(_col(ts))).isin(list(weekdays))
    )


def clock_text(ts, with_date: bool) -> Column:
    """The clock time as 'HH:MM:SS.ffffff', or with the date in front, six fraction digits."""
    # Built from clock fields: date_format would move times that the session's zone skips.
    us = time_of_day_us(ts)
    seconds = F.floor(us / US_PER_SECOND)
    clock = F.format_string(
        "%02d:%02d:%02d.%06d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, us % US_PER_SECOND
    )
    clock = F.when(_col(ts).isNotNull(), clock)
    return F.concat(F.to_date(_col(ts)).cast("string"), F.lit(" "), clock) if with_date else clock
