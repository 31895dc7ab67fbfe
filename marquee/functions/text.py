"""Text helpers: sorted string aggregation, name formatting and search-term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words dropped from film search terms.
STOP_WORDS = (
    "a an and are as at be but by for from has he her his in into is it its no not of on or she "
    "that the their they this to was who will with"
).split()

# A search term is a maximal run of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def sorted_join(col: str, sep: str = ", ", distinct: bool = False) -> Column:
    """Aggregate: the group's non-null values sorted by code point and joined; null if none."""
    d = "DISTINCT " if distinct else ""
    return F.expr(f"listagg({d}`{col}`, '{sep}') WITHIN GROUP (ORDER BY `{col}`)")


def full_name(first, last, sep: str = " ") -> Column:
    return F.concat(F.col(first), F.lit(sep), F.col(last))


def capitalised(col) -> Column:
    """First character upper-cased, the rest lower-cased (not ``initcap``, which does every word)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2**31 - 1)))


def search_terms(text: Column, stop_words=STOP_WORDS) -> Column:
    """Distinct lower-case terms of ``text`` without stop words, sorted by code point."""
    terms = F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
    kept = F.array_except(terms, F.array(*[F.lit(w) for w in stop_words]))
    return F.array_sort(F.array_distinct(kept))
