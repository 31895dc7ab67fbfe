"""marquee: batch analytics for film-rental stores, a student dormitory and an income census.

Every query is a function ``query(spark, source, **params) -> DataFrame``.  ``source`` is either a
folder holding one Parquet file per table (``film.parquet``, ``rental.parquet`` ...) or a mapping of
table name to DataFrame, so the same code runs over a data lake and over small hand-made frames.
All work is expressed with the DataFrame API and left to Catalyst and adaptive query execution.
"""

from marquee.catalog import Catalog, catalog

__all__ = ["Catalog", "catalog"]
