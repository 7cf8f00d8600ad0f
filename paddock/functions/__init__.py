"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start clock format of a race: date and time read together.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def combine_date_time(date, time) -> Column:
    """A date and a ``HH:mm:ss`` clock read as one timestamp.

    NULL when either part is NULL or the clock is not valid (``\\N``, ``TBC``,
    an hour above 23...). A bad clock never fails the job.
    """
    text = F.concat(F.date_format(_c(date), "yyyy-MM-dd"), F.lit(" "), _c(time))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT))


def full_name(name_struct) -> Column:
    """``forename surname`` from a name struct, NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) so that a missing part gives NULL rather than
    a half name; text is joined exactly as delivered.
    """
    s = _c(name_struct)
    return F.concat(s.getField("forename"), F.lit(" "), s.getField("surname"))


def win_flag(position) -> Column:
    """1 for a win, 0 for anything else including NULL."""
    return F.when(_c(position) == 1, 1).otherwise(0)


def position_score(position, cutoff: int = 10) -> Column:
    """Score of a top-``cutoff`` finish: ``cutoff`` for a win down to 1."""
    return F.lit(cutoff + 1) - _c(position)


def lap_time_ms(text) -> Column:
    """A lap time written ``m:ss.sss`` in milliseconds; NULL for other text.

    Minutes may have any number of digits, seconds exactly two and the
    fraction exactly three.
    """
    t = _c(text)
    pattern = r"^(\d+):(\d{2})\.(\d{3})$"
    ok = t.rlike(pattern)
    minutes = F.regexp_extract(t, pattern, 1).cast("bigint")
    seconds = F.regexp_extract(t, pattern, 2).cast("bigint")
    millis = F.regexp_extract(t, pattern, 3).cast("bigint")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def points_as_double(points) -> Column:
    return _c(points).cast("double")


def truncate_to_int(value) -> Column:
    """Cut the fraction off (12.5 gives 12), as an INT."""
    return _c(value).cast("int")
