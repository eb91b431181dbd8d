"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a DST transition. These helpers are independent of the time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def _epoch_minute_sql(timestamp: str) -> str:
    epoch_day = f"CAST(unix_date(CAST({timestamp} AS DATE)) AS BIGINT)"
    return f"({epoch_day} * {MINUTES_PER_DAY} + hour({timestamp}) * 60 + minute({timestamp}))"


def minutes_between_sql(start: str, end: str) -> str:
    """Build the SQL equivalent of ``minutes_between`` for view definitions."""
    return f"try_cast({_epoch_minute_sql(end)} - {_epoch_minute_sql(start)} AS INT)"


def minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1, 10:00:00 to 10:00:59 is 0."""
    return F.expr(minutes_between_sql(start, end))


def epoch_minute(timestamp: str) -> Column:
    """Return the whole wall-clock minutes since the Unix epoch, rounded down."""
    return F.expr(_epoch_minute_sql(timestamp))


def epoch_micros(timestamp: str) -> Column:
    """Return the wall-clock microseconds since the Unix epoch."""
    seconds = F.extract(F.lit("SECOND"), timestamp)
    return epoch_minute(timestamp) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def day_of(timestamp: str) -> Column:
    return F.col(timestamp).cast("date")


def hour_start(timestamp: str) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def midnight(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")
