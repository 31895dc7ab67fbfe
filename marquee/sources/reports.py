"""Report sinks: JSON objects and an XML document, both keeping nulls and non-ASCII text."""

from __future__ import annotations

from pyspark.sql import DataFrame

XML_DECLARATION = 'version="1.0" encoding="UTF-8"'


def export_report(df: DataFrame, path: str, fmt: str = "json") -> str:
    """Write ``df`` to the folder ``path`` as ``json`` or ``xml``; returns ``path``.

    JSON: one object per row with every field, nulls written as null.  XML: root ``Report``, one
    ``Row`` per row, one element per column, null as the text ``None``, escaped text, and an XML
    declaration.  Column names must be valid element names (snake case).  Each task writes its own
    part file, so a sorted report stays in order across part files and no single task carries
    the whole report; every XML part is a complete document.
    """
    out = df
    if fmt == "json":
        out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    elif fmt == "xml":
        (
            out.write.mode("errorifexists")
            .format("xml")
            .option("rootTag", "Report")
            .option("rowTag", "Row")
            .option("nullValue", "None")
            .option("declaration", XML_DECLARATION)
            .save(path)
        )
    else:
        raise ValueError(f"unknown report format {fmt!r}")
    return path
