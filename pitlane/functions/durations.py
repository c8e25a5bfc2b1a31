"""Text durations and clock times as numbers, as native column expressions.

Timing feeds carry durations as pandas ``Timedelta`` text (``0 days 00:01:33.123000``) and pit-stop
services carry ``S.fff`` or ``M:SS.fff``. Everything here is a Catalyst expression, so it runs inside
whole-stage codegen with no Python on the executors.

Durations are computed in whole milliseconds (BIGINT) first and only then turned into seconds, so
sums and means are exact and rounding is decided on integers, not on binary fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'D days HH:MM:SS.fff' with exactly three fraction digits read; anything after them is ignored.
STRICT_LAP_TIME = r"^([0-9]+) days ([0-9]+):([0-9]+):([0-9]+)\.([0-9]{3})"
# As above, but the fraction is optional and may have any number of digits (first three read).
LENIENT_LAP_TIME = r"^([0-9]+) days ([0-9]+):([0-9]+):([0-9]+)(\.([0-9]+))?"
# Full-string form used to validate feed rows: whole seconds or any number of fraction digits.
LAP_TIME_FORM = r"^[0-9]+ days [0-9]+:[0-9]+:[0-9]+(\.[0-9]+)?\z"

# Pit-stop durations: seconds 'S.fff', or minutes and seconds 'M:SS.fff' above a minute.
PIT_SECONDS = r"^([0-9]+)\.([0-9]{3})\z"
PIT_MINUTES = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"
# Time of day 'HH:MM:SS'.
CLOCK_TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    # try_cast: an over-long digit run becomes NULL instead of failing under ANSI mode.
    return F.regexp_extract(c, pattern, idx).try_cast("bigint")


def _scaled_sum(terms: list[tuple[Column, int]]) -> Column:
    """Sum of value*scale with overflow to NULL rather than an error."""
    total = None
    for value, scale in terms:
        part = F.try_multiply(value, F.lit(scale).cast("bigint")) if scale != 1 else value
        total = part if total is None else F.try_add(total, part)
    return total


def lap_time_millis(lap_time: Column | str, strict: bool = True) -> Column:
    """Lap duration text as BIGINT milliseconds, NULL when the text does not parse.

    strict=True needs exactly three fraction digits after the seconds (whole seconds give NULL);
    strict=False accepts whole seconds and pads or truncates the fraction to milliseconds.
    """
    c = _col(lap_time)
    if strict:
        pattern = STRICT_LAP_TIME
        frac = _group(c, pattern, 5)
    else:
        pattern = LENIENT_LAP_TIME
        digits = F.regexp_extract(c, pattern, 6)
        frac = F.rpad(F.substring(digits, 1, 3), 3, "0").try_cast("bigint")
    millis = _scaled_sum([
        (_group(c, pattern, 1), 86_400_000),
        (_group(c, pattern, 2), 3_600_000),
        (_group(c, pattern, 3), 60_000),
        (_group(c, pattern, 4), 1_000),
        (frac, 1),
    ])
    return F.when(c.rlike(pattern), millis)


def millis_to_seconds(millis: Column | str) -> Column:
    """BIGINT milliseconds as DOUBLE seconds (the closest double to the exact decimal)."""
    return _col(millis).cast("double") / F.lit(1000.0)


def lap_time_seconds(lap_time: Column | str, strict: bool = True) -> Column:
    """Lap duration text as DOUBLE seconds; see lap_time_millis for the accepted forms."""
    return millis_to_seconds(lap_time_millis(lap_time, strict))


def half_up_mean_seconds(sum_millis: Column | str, count: Column | str) -> Column:
    """Mean of integer milliseconds rounded half-up to whole milliseconds, as seconds.

    Exact on integers: floor((2*sum + n) / (2*n)). NULL when n is 0.
    """
    s, n = _col(sum_millis), _col(count)
    rounded = F.floor((F.lit(2) * s + n) / (F.lit(2) * n))
    return F.when(n > 0, millis_to_seconds(rounded))


def pit_duration_seconds(duration: Column | str) -> Column:
    """Pit-stop duration text 'S.fff' or 'M:SS.fff' as DOUBLE seconds, else NULL."""
    c = _col(duration)
    seconds = _scaled_sum([(_group(c, PIT_SECONDS, 1), 1000), (_group(c, PIT_SECONDS, 2), 1)])
    minutes = _scaled_sum([
        (_group(c, PIT_MINUTES, 1), 60_000),
        (_group(c, PIT_MINUTES, 2), 1000),
        (_group(c, PIT_MINUTES, 3), 1),
    ])
    millis = F.when(c.rlike(PIT_SECONDS), seconds).when(c.rlike(PIT_MINUTES), minutes)
    return millis_to_seconds(millis)


def is_pit_duration(duration: Column | str) -> Column:
    c = _col(duration)
    return F.coalesce(c.rlike(PIT_SECONDS) | c.rlike(PIT_MINUTES), F.lit(False))


def clock_seconds(clock: Column | str) -> Column:
    """Time of day 'HH:MM:SS' as INT seconds after midnight, else NULL."""
    c = _col(clock)
    total = (
        _group(c, CLOCK_TIME, 1) * 3600 + _group(c, CLOCK_TIME, 2) * 60 + _group(c, CLOCK_TIME, 3)
    )
    return F.when(c.rlike(CLOCK_TIME), total.cast("int"))


def whole_number(text: Column | str) -> Column:
    """Numeric text as INT when it is a whole number that fits, else NULL ('5', '5.0' -> 5)."""
    c = _col(text)
    return F.when(c.rlike(r"^-?[0-9]+(\.0+)?\z"), F.regexp_extract(c, "^-?[0-9]+", 0).try_cast("int"))
