"""Dates and instants through their text form.

The warehouse receives dates as ISO days and instants as ISO text with a UTC
offset, which it parses back.  The round trip must denote the same day or the
same instant to the microsecond, so the text carries six fraction digits
(dropped when zero) and an explicit offset; sessions run in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
INSTANT_FORMAT_WHOLE = "yyyy-MM-dd HH:mm:ssxxx"


def instant_text(col: Column) -> Column:
    """ISO text of an instant with offset; the fraction is omitted when zero."""
    whole = F.date_trunc("second", col) == col
    return F.when(whole, F.date_format(col, INSTANT_FORMAT_WHOLE)).otherwise(
        F.date_format(col, INSTANT_FORMAT))


def day_text(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def utc_day(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def temporal_roundtrip_columns(df: DataFrame) -> DataFrame:
    """Send every date and timestamp column through text and back.

    Columns are picked by type; other columns and nulls pass unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(instant_text(c), "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx")
        elif isinstance(f.dataType, T.DateType):
            c = F.to_date(day_text(c), "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)
