"""Expressions of the flat post layout and its text renderings.

The placeholders replace a missing parent record only: a post without an author
is written by ``Undefined``, but an author present without a name keeps a null
name; likewise for the place and its country.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "Undefined"
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_user(author: Column | str = "author") -> Column:
    a = _col(author)
    return F.when(a.isNull(), F.lit(UNDEFINED)).otherwise(a.getField("name"))


def default_country(place: Column | str = "place") -> Column:
    p = _col(place)
    return F.when(p.isNull(), F.lit(UNDEFINED)).otherwise(p.getField("country"))


def default_language(lang: Column | str = "lang") -> Column:
    return F.coalesce(_col(lang), F.lit(UNKNOWN))


def format_count_line(n: Column | str) -> Column:
    """``SIZE n``: the size line of a report."""
    return F.concat(F.lit("SIZE "), _col(n).cast("string"))


def format_pair_line(key: Column | str, n: Column | str) -> Column:
    """``(key,n)``, with a null key written as ``null``."""
    return F.concat(
        F.lit("("),
        F.coalesce(_col(key), F.lit("null")),
        F.lit(","),
        _col(n).cast("string"),
        F.lit(")"),
    )
