"""Text helpers: white space, tokens and person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so that tabs, newlines and no-break spaces count.
WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (F.trim only removes blanks)."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def squeeze_ws(c: Column) -> Column:
    """Strip, then turn every inner run of white space into one blank."""
    return F.regexp_replace(strip_ws(c), rf"{WS}+", " ")


def first_token(name: Column) -> Column:
    """First blank-separated token of a squeezed name; NULL for NULL or empty text."""
    return F.when(name.isNotNull() & (name != ""), F.substring_index(name, " ", 1))


def rest_tokens(name: Column) -> Column:
    """Everything after the first token of a squeezed name; NULL if there is one token."""
    return F.when(
        name.contains(" "), F.regexp_extract(name, r"^[^ ]+ (.*)$", 1)
    )


def int_token(c: Column, n: int) -> Column:
    """The n-th (0-based) white-space-separated token as an integer, NULL if absent or not an integer."""
    tok = F.get(F.split(strip_ws(c), rf"{WS}+"), F.lit(n))
    return F.when(tok.rlike(r"^[+-]?[0-9]+$"), tok.try_cast("int"))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a blank; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def name_key(c: Column) -> Column:
    """Case- and outer-white-space-insensitive key for matching names across sources."""
    return F.lower(strip_ws(c))
