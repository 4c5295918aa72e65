"""Hour folders and ISO-8601 times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder layout of landed files: raw/<source...>/YYYY/MM/DD/HH/<file>.
HOUR_PATH_PATTERN = "yyyy/MM/dd/HH"
HOUR_PATH_REGEX = r"^\d{4}/\d{2}/\d{2}/\d{2}$"
# A date and a time of day, optionally seconds, fraction and offset.
ISO_DATE_TIME_REGEX = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_path_of_key(key: Column | str) -> Column:
    """'YYYY/MM/DD/HH' from '/'-split segments 3-6 (zero-based) of an object key."""
    return F.array_join(F.slice(F.split(_col(key), "/"), 4, 4), "/")


def hour_from_key(key: Column | str) -> Column:
    """UTC hour named by the key's hour folders; NULL when they are not a valid hour."""
    path = hour_path_of_key(key)
    return F.when(path.rlike(HOUR_PATH_REGEX), F.try_to_timestamp(path, F.lit(HOUR_PATH_PATTERN)))


def parse_iso_time(text: Column | str) -> Column:
    """ISO-8601 date-time text as a timestamp; an offset is applied, none means UTC.

    Empty text, words, epoch digits and impossible dates give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_TIME_REGEX), F.try_to_timestamp(t))


def hour_of(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def format_hour_path(ts: Column | str) -> Column:
    """'YYYY/MM/DD/HH' of a UTC time: the hour folder and the hourly job's name."""
    return F.date_format(_col(ts), HOUR_PATH_PATTERN)


def epoch_to_iso(seconds: Column | str, always_fraction: bool = False) -> Column:
    """Epoch seconds as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC.

    The fraction is written when the value has one (or always, if asked).
    """
    micros = F.round(_col(seconds) * F.lit(1_000_000)).cast("long")
    return iso_utc(F.timestamp_micros(micros), always_fraction)


def iso_utc(ts: Column | str, always_fraction: bool = True) -> Column:
    """A UTC timestamp as ISO-8601 with '+00:00'."""
    t = _col(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(t, ".SSSSSS")
    if always_fraction:
        return F.concat(base, frac, F.lit("+00:00"))
    has_fraction = (F.unix_micros(t) % 1_000_000) != 0
    return F.concat(base, F.when(has_fraction, frac).otherwise(F.lit("")), F.lit("+00:00"))


def iso_local_micros(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff' without offset: the snapshot store's run-time key."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def partition_strings(ts_hour: Column | str) -> list[Column]:
    """Zero-padded year, month, day and hour strings of the history table."""
    t = _col(ts_hour)
    return [
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
        F.date_format(t, "HH").alias("hour"),
    ]
