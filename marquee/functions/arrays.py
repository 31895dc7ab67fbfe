"""Array expressions on short fixed-length vectors, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def negate_between(v, low, high) -> Column:
    """Elements strictly between ``low`` and ``high`` change sign; order and length kept."""
    return F.transform(_col(v), lambda x: F.when((x > low) & (x < high), -x).otherwise(x))


def zero_first_max(v) -> Column:
    """Only the first (lowest-index) occurrence of the maximum becomes 0."""
    arr = _col(v)
    first = F.array_position(arr, F.array_max(arr)) - 1
    return F.transform(arr, lambda x, i: F.when(i == first, F.lit(0).cast("bigint")).otherwise(x))


def not_constant(v) -> Column:
    """True when the vector has at least two different elements."""
    arr = _col(v)
    return F.exists(arr, lambda x: x != F.get(arr, 0))


def matches_patterns(v, patterns: Sequence[Sequence[int]]) -> Column:
    """True when, for every pattern b, exactly len(b) elements of ``v`` (repeats counted) occur in b.

    Repeats matter: against [1, 2], [1, 1, 5] passes and [1, 2, 2] fails, so a set
    intersection would be wrong.
    """
    arr = _col(v)
    cond = F.lit(True)
    for b in patterns:
        lit_b = F.array(*[F.lit(x).cast("bigint") for x in b])
        cond = cond & (F.size(F.filter(arr, lambda x: F.array_contains(lit_b, x))) == len(b))
    return cond


def euclidean(a, b) -> Column:
    """Euclidean distance of two equal-length numeric arrays."""
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def exact_product(values) -> Column:
    """Exact integer product of an array of bigints (1 for an empty array)."""
    return F.aggregate(_col(values), F.lit(1).cast("bigint"), lambda acc, x: acc * x)
