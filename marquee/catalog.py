"""Table access by name, from a Parquet folder or from a mapping of DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import SCHEMAS


class Catalog:
    """Resolves table names to DataFrames.

    A folder source reads ``<folder>/<name>.parquet`` lazily; nothing is scanned until an action
    runs, so Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Mapping[str, DataFrame],
        unique_rentals: bool = False,
    ):
        """``unique_rentals=True`` declares that the rental table already holds one row per
        rental_id (for example the clean table written by ``rental_facts_ingest``), so jobs skip
        the de-duplication shuffle of the largest table."""
        self.spark = spark
        self.source = source
        self.unique_rentals = unique_rentals
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table ``name``; a folder table is read once per catalog, with its declared schema
        when one is known (no footer inference)."""
        if isinstance(self.source, Mapping):
            try:
                return self.source[name]
            except KeyError:
                raise KeyError(f"table {name!r} is not among the given frames") from None
        if name not in self._tables:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(f"{self.source.rstrip('/')}/{name}.parquet")
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def rentals(self, *columns: str, where=None) -> DataFrame:
        """The rental table with one row per rental_id, optionally only rows matching ``where``.

        Rental rows that share a rental_id are copies of one delivery, so any one of them stands
        for the rental.  The filter is applied first (and pushed into the scan); only
        ``rental_id`` and the requested columns are read and shuffled.
        """
        cols = ["rental_id", *[c for c in columns if c != "rental_id"]]
        rental = self.table("rental")
        if where is not None:
            rental = rental.filter(where)
        rentals = rental.select(*cols)
        return rentals if self.unique_rentals else rentals.dropDuplicates(["rental_id"])


def catalog(spark: SparkSession, source) -> Catalog:
    return source if isinstance(source, Catalog) else Catalog(spark, source)

