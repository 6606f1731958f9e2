"""Scalar column functions used by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.sources.feeds import snake

snake_case = snake

# 'm:ss.sss' lap and session times: minutes, two-digit seconds, three-digit fraction.
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"
# Pit-stop durations: plain seconds ('23', '23.4') or 'm:ss.sss' from one minute on.
SECONDS_PATTERN = r"^(\d+(?:\.\d+)?)$"
MINUTES_SECONDS_PATTERN = r"^(\d+):(\d{1,2}(?:\.\d+)?)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL (not ``concat_ws``)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def combine_date_time(date: str | Column, time: str | Column) -> Column:
    """Race date plus local clock text 'HH:mm:ss' as a timestamp in the session zone.

    NULL, never an error, when either part is missing, the text is the ``\\N``
    marker or not a valid clock time (for example '25:61:00').
    """
    text = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" "), _col(time))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def position_score(position: str | Column, places: int = 10) -> Column:
    """Uniform rescoring: first place scores ``places``, last scoring place scores 1."""
    return F.lit(places + 1) - _col(position)


def lap_time_ms(text: str | Column) -> Column:
    """'m:ss.sss' (surrounding blanks ignored) in milliseconds as INT; other text gives NULL."""
    t = F.trim(_col(text))
    ok = t.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(t, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(t, LAP_TIME_PATTERN, 2).try_cast("bigint")
    frac = F.regexp_extract(t, LAP_TIME_PATTERN, 3).try_cast("bigint")
    ms = minutes * 60000 + seconds * 1000 + frac
    return F.when(ok, ms.try_cast("int"))


def duration_text_ms(text: str | Column) -> Column:
    """Stop duration text read as seconds ('23.4', '23' or 'm:ss.sss'), in whole ms (BIGINT)."""
    t = F.trim(_col(text))
    plain = F.regexp_extract(t, SECONDS_PATTERN, 1).try_cast("decimal(24,6)")
    mins = F.regexp_extract(t, MINUTES_SECONDS_PATTERN, 1).try_cast("decimal(24,6)")
    secs = F.regexp_extract(t, MINUTES_SECONDS_PATTERN, 2).try_cast("decimal(24,6)")
    seconds = (
        F.when(t.rlike(SECONDS_PATTERN), plain)
        .when(t.rlike(MINUTES_SECONDS_PATTERN), mins * 60 + secs)
    )
    return F.round(seconds * 1000, 0).try_cast("bigint")


def stop_duration_ms(milliseconds: str | Column, duration: str | Column) -> Column:
    """A stop's duration: its ``milliseconds``, else its duration text converted."""
    return F.coalesce(_col(milliseconds).cast("bigint"), duration_text_ms(duration))
