"""Full-text search over films: search terms per film and all-terms queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import catalog
from marquee.functions.text import STOP_WORDS, search_terms


def film_text(title="title", description="description"):
    return F.concat(F.col(title), F.lit(" "), F.coalesce(F.col(description), F.lit("")))


def fulltext_terms(spark: SparkSession, source) -> DataFrame:
    """Each film's distinct lower-case terms from title and description, stop words removed."""
    f = catalog(spark, source).film
    return f.select("film_id", search_terms(film_text()).alias("terms"))


def fulltext_search(spark: SparkSession, source, query: str = "ferry pilot") -> DataFrame:
    """Films whose terms include every term of ``query`` (same rules; no terms matches nothing)."""
    f = catalog(spark, source).film
    wanted = search_terms(F.lit(query))
    terms = search_terms(film_text())
    hit = (F.size(wanted) > 0) & (F.size(F.array_except(wanted, terms)) == 0)
    return f.filter(hit).select("film_id", "title")


_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
_TERMS_SQL = (
    "list_sort(list_distinct(list_filter(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{N}}]+'), "
    f"lambda x: NOT list_contains({_STOP_LIST}, x))))"
)

FULLTEXT_TERMS_SQL = f"""
SELECT film_id, coalesce({_TERMS_SQL.format(text="title || ' ' || coalesce(description, '')")},
                         []::VARCHAR[]) AS terms
FROM film
"""

FULLTEXT_SEARCH_SQL = f"""
WITH t AS (SELECT film_id, title,
             {_TERMS_SQL.format(text="title || ' ' || coalesce(description, '')")} AS terms FROM film),
q AS (SELECT {_TERMS_SQL.format(text="'ferry pilot'")} AS q)
SELECT film_id, title FROM t, q WHERE len(q) > 0 AND list_has_all(terms, q)
"""
