"""Keyword and term matching on post text.

Matching is a literal substring test: no wildcards, no word boundaries, and an
empty keyword matches every non-null text. Case-insensitive matching lower-cases
both sides with Spark's ``lower``, which applies the locale-independent full
Unicode case mapping (``İ`` becomes ``i`` plus a combining dot). Null text never
matches because the comparison is null and filters drop it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: ColumnOrName | str) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def lower_text(c: ColumnOrName) -> Column:
    """Lower-case text with the locale-independent Unicode mapping."""
    return F.lower(_col(c))


def contains_text(c: ColumnOrName, needle: Column | str) -> Column:
    """Case-sensitive literal substring test (``%`` and ``_`` are plain)."""
    return _col(c).contains(_lit(needle))


def contains_ci(c: ColumnOrName, needle: Column | str) -> Column:
    """Substring test after lower-casing both sides."""
    return F.lower(_col(c)).contains(F.lower(_lit(needle)))


def contains_any_ci(c: ColumnOrName, terms: Iterable[str]) -> Column:
    """True when the text contains any of the terms, ignoring case.

    The list is the set of tracked terms; it must not be empty, because a feed
    that tracks nothing delivers nothing.
    """
    terms = list(terms)
    if not terms:
        raise ValueError("terms must be a non-empty list")
    if any(not isinstance(t, str) for t in terms):
        raise TypeError("terms must be strings")
    lowered = F.lower(_col(c))
    cond = None
    for t in dict.fromkeys(terms):  # repeated terms add nothing
        one = lowered.contains(F.lower(F.lit(t)))
        cond = one if cond is None else (cond | one)
    return cond


def term_matches(
    text: ColumnOrName,
    lang: ColumnOrName,
    term: ColumnOrName,
    case_sensitive: ColumnOrName,
    term_lang: ColumnOrName,
    lowered_text: ColumnOrName | None = None,
    lowered_term: ColumnOrName | None = None,
) -> Column:
    """Whether a post matches a watched term under the term's own rules.

    Case-sensitive terms match exactly, others after lower-casing both sides;
    a term with a language only matches posts of exactly that language.
    White space in the term is part of it. In a join of many posts with many
    terms, pass columns holding the lower-cased text and term, so each is
    lower-cased once rather than once per pair.
    """
    text, lang, term = _col(text), _col(lang), _col(term)
    case_sensitive, term_lang = _col(case_sensitive), _col(term_lang)
    low_text = F.lower(text) if lowered_text is None else _col(lowered_text)
    low_term = F.lower(term) if lowered_term is None else _col(lowered_term)
    found = F.when(case_sensitive, text.contains(term)).otherwise(low_text.contains(low_term))
    return found & (term_lang.isNull() | (lang == term_lang))
