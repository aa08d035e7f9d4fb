"""Arithmetic on ``timestamp_ntz`` columns that hold UTC.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1)
_ISO_8601 = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?)"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)
_BASIC_FORMAT = r"\A([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def to_zoned(ts: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, as required by watermarks."""
    return timestamp_micros(micros_between(timestamp_ntz_literal(_EPOCH), ts))


def from_zoned(zoned_ts: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``; the inverse of ``to_zoned``."""
    return timestamp_ntz_literal(_EPOCH) + unix_micros(zoned_ts) * lit(
        timedelta(microseconds=1)
    )


def period_number(ts: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    epoch_micros = micros_between(timestamp_ntz_literal(_EPOCH), ts)
    return floor(epoch_micros.cast("decimal(19,0)") / period_micros).cast("long")


def truncate_to_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC, returning null if it is invalid.

    Supports both the extended format (2025-03-03T10:00:00Z) and the basic format
    (20250303T100000Z). A timestamp without an offset is assumed to be UTC.
    """
    text = regexp_replace(text, _BASIC_FORMAT + "([0-9]{2})", "$1-$2-$3T$4:$5:$6")
    text = regexp_replace(text, _BASIC_FORMAT, "$1-$2-$3T$4:$5")
    local_time = replace(regexp_extract(text, _ISO_8601, 1), lit(","), lit("."))
    utc_offset = coalesce(nullif(regexp_extract(text, _ISO_8601, 2), lit("")), lit("Z"))
    local_epoch = concat(lit(_EPOCH.isoformat()), utc_offset).try_cast("timestamp")
    return local_time.try_cast("timestamp_ntz") + make_dt_interval(
        secs=unix_seconds(local_epoch)
    )
