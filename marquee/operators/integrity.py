"""Integrity checks that a database would enforce on write, run here as whole-table jobs.

Each check returns the offending keys as rows, so it scales with the table and can feed a
quarantine or a report.  Duplicate and orphan checks aggregate before they join: keys are
counted first and only the distinct keys meet the parent table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def value_rule_violations(df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """(rule, key) for every row breaking a row-level rule; ``rules`` maps name → breaking condition.

    A condition that is null (a null value) does not break the rule.  All rules are evaluated
    in one projection and exploded, so the table is read once.
    """
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (
        df.select(_key_text(key).alias("key"), F.explode(F.array_compact(flags)).alias("rule"))
        .select("rule", "key")
        .distinct()
    )


def duplicate_keys(df: DataFrame, key: Sequence[str], rule: str) -> DataFrame:
    """(rule, key) for every key carried by more than one row."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(rule).alias("rule"), _key_text(key).alias("key"))
    )


def shared_natural_keys(df: DataFrame, natural: Sequence[str], ident: str, rule: str) -> DataFrame:
    """(rule, id) for every id whose natural key is shared with another, distinct id."""
    pairs = df.select(*natural, ident).distinct()
    shared = pairs.groupBy(*natural).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return (
        pairs.join(shared.select(*natural), list(natural), "left_semi")
        .select(F.lit(rule).alias("rule"), F.col(ident).cast("string").alias("key"))
        .distinct()
    )


def orphans(child: DataFrame, ref: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """(reference, missing_value, child_rows): child values with no parent row; nulls never count.

    Child rows are counted per value first, so only distinct values reach the anti join.
    """
    counts = child.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_v")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    keys = parent.select(F.col(parent_key).alias("_v"))
    return counts.join(keys, "_v", "left_anti").select(
        F.lit(name).alias("reference"), F.col("_v").cast("bigint").alias("missing_value"), "child_rows"
    )


def blocking_children(child: DataFrame, ref: str, deleted: DataFrame, parent_key: str) -> DataFrame:
    """Child rows that would block deleting the ``deleted`` parent keys (a restricted delete)."""
    keys = deleted.select(F.col(parent_key).alias(ref)).distinct()
    return child.join(keys, ref, "left_semi")
