"""Text helpers for story bodies, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (general category L) in the lower-cased text.
TOKEN_PATTERN = r"\p{L}+"
# A body is blank when it holds nothing but Unicode white space.
BLANK_PATTERN = r"^\p{IsWhite_Space}*$"


def tokens(text: Column) -> Column:
    """Array of tokens: letters runs of the lower-cased text, no Unicode normalisation.

    Digits, punctuation, white space, markup and combining marks end a token, so a decomposed accent
    splits its word in two.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_PATTERN)


def host_of(site: Column) -> Column:
    """Site host as matched against the sites table: lower case, one leading ``www.`` removed."""
    return F.regexp_replace(F.lower(site), r"^www\.", "")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
