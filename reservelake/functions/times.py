"""TIMESTAMP_NTZ expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``F.lit`` would shift the value by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def truncate_to_date(ts_col: str) -> Column:
    """Return the date part of ``ts_col``."""
    return F.expr(f"date({ts_col})")


def month_start(ts_col: str) -> Column:
    """Return the first day of the month containing ``ts_col``."""
    return F.expr(f"trunc(date({ts_col}), 'month')")


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate ``ts_col`` to the hour."""
    return F.expr(
        f"CAST(date({ts_col}) AS timestamp_ntz) + hour({ts_col}) * INTERVAL 1 HOUR"
    )


def epoch_minutes(ts_col: str) -> Column:
    """Convert ``ts_col`` to whole minutes since the Unix epoch."""
    return F.expr(f"({ts_col} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MINUTE")


def truncate_to_second(ts_col: str) -> Column:
    """Truncate ``ts_col`` to the second."""
    return F.expr(
        f"{ts_col} - make_dt_interval(0, 0, 0, extract(SECOND FROM {ts_col}) % 1)"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def to_utc_ntz(ts_col: str) -> Column:
    """Convert the timezone-aware column ``ts_col`` to TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({ts_col}) * INTERVAL 1 MICROSECOND"
    )
