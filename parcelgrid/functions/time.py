"""Instants: parsing ISO text, epoch decoding, exact hour arithmetic and ISO output."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO 8601 instants accepted everywhere: date 'T' time, optional 1-6 fraction
# digits, optional 'Z' or '+hh:mm' / '-hh:mm'. No offset means UTC.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

LOCAL_ZONE = "America/Santiago"
_MICROS_PER_SECOND = 1_000_000


def parse_instant(text: Column) -> Column:
    """ISO text → timestamp; NULL when absent, malformed or not a real calendar time."""
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def bad_instant(text: Column) -> Column:
    """True when a text is present but is not a valid ISO instant."""
    return text.isNotNull() & parse_instant(text).isNull()


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def plus_hours(ts: Column, hours: int) -> Column:
    """Exactly ``hours`` × 3600 s later, whatever the session zone's clock changes."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours * 3600 * _MICROS_PER_SECOND))


def minus_minutes(ts, minutes: int) -> Column:
    ts = F.lit(ts) if not isinstance(ts, Column) else ts
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(int(minutes) * 60 * _MICROS_PER_SECOND))


def iso_local(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """'yyyy-MM-ddTHH:mm:ss±hh:mm' in ``zone`` local time, fraction dropped.

    The local wall time and its offset come from the same shifted instant, so the
    text is right on both sides of a clock change. Requires a UTC session zone.
    """
    local = F.from_utc_timestamp(ts, zone)
    offset_s = F.unix_seconds(local) - F.unix_seconds(ts)
    sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
    magnitude = F.abs(offset_s)
    offset = F.concat(sign, F.lpad((magnitude / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad(((magnitude % 3600) / 60).cast("int").cast("string"), 2, "0"))
    return F.when(ts.isNotNull(), F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), offset))


def iso_utc(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+00:00', with six fraction digits only when they are not all zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    fraction = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(F.unix_micros(ts) % _MICROS_PER_SECOND == 0, whole).otherwise(fraction)


_LOCAL_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def local_text_to_instant(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Zone-less local date-time text → the instant it names in ``zone``.

    NULL when the text is not a date-time, when it falls in a clock-change gap
    (no instant has that local time) or in an overlap (two instants have it).
    """
    wall = F.when(text.rlike(_LOCAL_TEXT), F.regexp_replace(text, " ", "T").try_cast("timestamp_ntz"))
    wall_utc = wall.cast("string").try_cast("timestamp")  # the wall time read as if it were UTC
    guess = F.to_utc_timestamp(wall_utc, zone)

    def shows(instant: Column) -> Column:
        return F.from_utc_timestamp(instant, zone) == wall_utc

    hour = F.expr("INTERVAL 1 HOUR")
    half = F.expr("INTERVAL 30 MINUTES")
    other = shows(guess - hour) | shows(guess + hour) | shows(guess - half) | shows(guess + half)
    return F.when(shows(guess) & ~other, guess)


def iso_local_text(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """ISO text with the local offset for zone-less local text; NULL when unparseable or ambiguous."""
    return iso_local(local_text_to_instant(text, zone), zone)
