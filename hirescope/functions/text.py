"""Cleaning of titles, employer names, locations, markers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.rules import LEGAL_SUFFIX_PATTERN, MIN_TITLE_LENGTH


def clean_title(title: Column) -> Column:
    """The title lower-cased, and nothing else."""
    return F.lower(title)


def clean_company(name: Column, suffix_pattern: str = LEGAL_SUFFIX_PATTERN) -> Column:
    """Lower-case, drop one trailing legal suffix, then trim spaces.

    Trimming comes last, so a name ending in a space keeps its suffix.
    """
    return F.trim(F.regexp_replace(F.lower(name), suffix_pattern, ""))


def extract_city(location: Column) -> Column:
    """Text before the first comma, trimmed, case kept; NULL stays NULL."""
    return F.trim(F.substring_index(location, ",", 1))


def flag_remote(title: Column, location: Column) -> Column:
    """True when the title or the location mentions remote work, in any case; never NULL."""
    hit = F.lower(title).contains("remote") | F.lower(location).contains("remote")
    return F.coalesce(hit, F.lit(False))


def is_usable_title(title: Column, min_length: int = MIN_TITLE_LENGTH) -> Column:
    """A non-NULL title longer than ``min_length`` characters, untrimmed."""
    return title.isNotNull() & (F.length(title) > min_length)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Turn missing-value markers into NULL in every top-level column.

    Floating-point NaN and the string "nan" in any letter case become NULL.
    Nothing is trimmed, so " nan" and "" stay as they are.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(field.dataType, T.StringType):
            c = F.when(F.lower(c) != "nan", c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


# ISO-8601 calendar date, optionally followed by a time of day, optionally
# ending in "Z" (UTC).
_ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?$"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date or date-time text as a UTC wall-clock ``timestamp_ntz``.

    A date alone is midnight. Text of any other shape, or an impossible
    calendar value, becomes NULL instead of failing the job.
    """
    stripped = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(_ISO_SHAPE), stripped.try_cast(T.TimestampNTZType()))


def utc_wall_time(instant: Column) -> Column:
    """An absolute instant as its UTC wall-clock time, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
