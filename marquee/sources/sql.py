"""SQL texts run with bound parameters, over given tables or over a schema that the caller chooses.

Values are always bound (``:as_of``), never pasted into a text.  ``Statements`` is a folder of texts, one
``<name>.sql`` file each.  They name their tables as ``IDENTIFIER(:schema || '.payment')``, so the same text
runs on any schema, say last year's archive or a test copy.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import SCHEMAS

STATEMENTS = Path(__file__).parent.parent / "statements"


def named_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    **args,
) -> DataFrame:
    """Run ``sql`` over ``tables`` with named ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


class Statements:
    """The SQL texts of a folder, by name."""

    def __init__(self, folder: str | Path = STATEMENTS):
        self.folder = Path(folder)

    def names(self) -> list[str]:
        return sorted(p.stem for p in self.folder.glob("*.sql"))

    def text(self, name: str) -> str:
        if name not in self.names():
            raise KeyError(f"no statement {name!r}; there are {', '.join(self.names()) or 'none'}")
        return (self.folder / f"{name}.sql").read_text(encoding="utf-8")

    def run(self, spark: SparkSession, name: str, schema: str, **values) -> DataFrame:
        """The result of statement ``name`` on the tables of ``schema``, with ``values`` bound to its parameters.
        Every parameter needs a value, and every value a parameter.  Times without a zone are UTC."""
        text = self.text(name)
        wanted = set(re.findall(r"(?<!:):([A-Za-z_]\w*)", re.sub(r"--[^\n]*|'[^']*'", "", text))) - {"schema"}
        if wanted != set(values):
            raise ValueError(f"{name} takes {sorted(wanted)}, not {sorted(values)}")
        for key, value in values.items():
            if isinstance(value, datetime.datetime) and value.tzinfo is None:
                values[key] = value.replace(tzinfo=datetime.timezone.utc)
        return spark.sql(text, args={"schema": schema, **values})


def attach_schema(spark: SparkSession, schema: str, folder: str, tables: Iterable[str]) -> str:
    """Make the Parquet ``tables`` of ``folder`` known as ``schema.<table>`` in this session's catalog.  Only
    the catalog changes: the tables stay where they are."""
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", args={"schema": schema})
    for name in tables:
        if not spark.catalog.tableExists(f"{schema}.{name}"):
            path = f"{folder.rstrip('/')}/{name}.parquet"
            spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet", schema=SCHEMAS.get(name))
    return schema
