"""Parsing of the text columns the order and courier apps send.

Missing values come in three spellings (NULL, ``''`` and ``'null'``), id lists are
comma-separated text with stray blanks and junk, and measures carry mixed units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text spellings that mean "no value", besides a real NULL.
PLACEHOLDERS = ("", "null")

# Type of a parsed distance in km.
DISTANCE_TYPE = "decimal(30,12)"

# A token is an id only when it is made of ASCII digits; \A and \z anchor the whole
# string (Java's $ would also accept a trailing line break).
_ASCII_DIGITS = r"\A[0-9]+\z"
# The same rule over a whole list: a comma-delimited token of ASCII digits with only
# spaces around it.
_ID_TOKEN = r"(?:\A|,) *([0-9]+) *(?=,|\z)"
# Pickup times are sent as yyyy-MM-dd HH:mm:ss.
_PICKUP_FORMAT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holds_value(c) -> Column:
    """True when text is present: not NULL, ``''`` or ``'null'``. Never NULL itself."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*PLACEHOLDERS)


def null_placeholder(c, trim: bool = False) -> Column:
    """The text itself, or NULL when it is a placeholder (optionally after trimming blanks)."""
    c = _col(c)
    probe = F.trim(c) if trim else c
    return F.when(probe.isin(*PLACEHOLDERS), F.lit(None).cast("string")).otherwise(c)


def ascii_id(token) -> Column:
    """A trimmed token read as a bigint id when it is ASCII digits only, else NULL."""
    token = _col(token)
    return F.when(token.rlike(_ASCII_DIGITS), token.try_cast("bigint"))


def id_list(c, known: Column | None = None) -> Column:
    """The ids of an id list in text order, repeats kept; never NULL.

    Tokens that are not ASCII digits (after trimming spaces) or exceed a bigint are dropped. With
    ``known`` (a map column keyed by id, e.g. from
    :func:`ordersight.operators.lookups.dictionary`), ids that are not keys of the map
    are dropped too. The ids come from one regular-expression pass and an array cast,
    both code-generated; only the optional ``known`` test runs a lambda.
    """
    c = _col(c)
    ids = F.coalesce(
        F.array_compact(F.regexp_extract_all(c, F.lit(_ID_TOKEN), 1).try_cast("array<bigint>")),
        F.array().cast("array<bigint>"),
    )
    if known is not None:
        ids = F.when(F.size(ids) > 0, F.filter(ids, lambda x: F.map_contains_key(known, x))).otherwise(ids)
    return ids


def distance_km(c) -> Column:
    """Distance text as a decimal number of km: every 'km' removed, blanks trimmed.

    '20km', '13.4 km' and '23.4' parse; 'far', '' and 'null' give NULL. Up to 18 digits
    before the point and 12 after it are kept.
    """
    c = _col(c)
    return F.trim(F.replace(c, F.lit("km"), F.lit(""))).try_cast(DISTANCE_TYPE)


def duration_minutes(c) -> Column:
    """Duration text as whole minutes: all its digits joined in order.

    '25mins' gives 25 and '0' gives 0; '1.5 hours' gives 15 because durations are
    recorded in whole minutes. NULL when the text has no digit.
    """
    c = _col(c)
    return F.regexp_replace(c, "[^0-9]", "").try_cast("int")


def pickup_timestamp(c) -> Column:
    """Pickup text read as a zoneless timestamp in yyyy-MM-dd HH:mm:ss form, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_PICKUP_FORMAT), c.try_cast("timestamp_ntz"))
