"""Column-level cleaning rules shared by the feeds, the mart and the lookups.

Each function returns a Column expression built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrolens.schemas import MEASURE

# A trailing hyphen followed by the state code, with any white space around the hyphen.
STATE_SUFFIX = r"\s*-\s*RS$"
DEFAULT_STATE = "RS"

def parse_measure(text: Column) -> Column:
    """Text to a 6-place decimal; '..', '...', '-', 'X', null or any other non-number give null."""
    return text.try_cast(MEASURE)


def strict_int(text: Column) -> Column:
    """Integer from text; null stays null. Use :func:`is_bad_int` to detect text that is not one."""
    return text.try_cast("int")


def is_bad_int(text: Column) -> Column:
    """True when the text is present but is not an integer that fits in 32 bits."""
    return text.isNotNull() & text.try_cast("int").isNull()


def clean_place_name(name: Column) -> Column:
    """Strip a trailing ' - RS' (any spaces around the hyphen); inner hyphens and accents stay."""
    return F.regexp_replace(name, STATE_SUFFIX, "")


def growing_season(day: Column) -> Column:
    """Season label of a date: October to December belong to the next year's season,
    January to March to the same year's; April to September have no season (null)."""
    month = F.month(day)
    return (F.when(month >= 10, F.year(day) + 1)
            .when(month <= 3, F.year(day)))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def like_contains(pattern_text: Column | str) -> Column:
    """LIKE pattern that matches values containing the text.

    '%' and '_' in the text keep their wildcard meaning; every other character, the
    backslash included, matches itself.
    """
    text = F.lit(pattern_text) if isinstance(pattern_text, str) else pattern_text
    escaped = F.regexp_replace(text, r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def match_name(column: Column, text: str | Column) -> Column:
    """Case-insensitive containment with '%'/'_' wildcards (accents are significant)."""
    return F.ilike(column, like_contains(text))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def client_of(forwarded_for: Column, peer: Column) -> Column:
    """Client of a request: first forwarded address, else the peer, else 'unknown'."""
    first = strip_space(F.split(forwarded_for, ",", 2).getItem(0))
    peer_t = strip_space(peer)
    return (F.when(first.isNotNull() & (first != ""), first)
            .when(peer_t.isNotNull() & (peer_t != ""), peer_t)
            .otherwise(F.lit("unknown")))


def half_up(value: Column, places: int) -> Column:
    """Round a decimal half-up to ``places`` (Spark's ``round`` is half-up on decimals)."""
    return F.round(value, places)


def valid_json(body: Column) -> Column:
    """Whether the whole body is exactly one JSON value. Reading it by a schema cannot tell: broken text
    gives an empty record there, and text after a complete value is ignored. As the content of a
    surrounding array, a value with further text behind it no longer parses, an empty body gives
    no element, and several values give more than one."""
    inside = F.try_parse_json(F.concat(F.lit('{"body":['), body, F.lit("]}")))
    return (F.try_variant_get(inside, "$.body[0]", "variant").isNotNull()
            & F.try_variant_get(inside, "$.body[1]", "variant").isNull())
