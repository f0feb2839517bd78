"""Array and vector expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_vector(col: Column) -> Column:
    """``'[0.1, 0.2]'`` to ``array<double>``; null, non-array text and null elements give null."""
    parsed = F.from_json(col, "array<double>")
    return F.when(~F.exists(parsed, lambda x: x.isNull()), parsed)


def vector_to_columns(col: Column, dim: int, prefix: str = "e") -> list[Column]:
    """One column per position: ``e0`` ... ``e{dim-1}``; null past the end of a shorter vector."""
    return [F.get(col, F.lit(i)).alias(f"{prefix}{i}") for i in range(dim)]


def softmax(col: Column) -> Column:
    """Max-shifted softmax of a numeric array."""
    top = F.array_max(col)
    exps = F.transform(col, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def argmax(col: Column) -> Column:
    """0-based position of the first largest value."""
    return (F.array_position(col, F.array_max(col)) - 1).cast("int")


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def to_ml_vector(col: Column) -> Column:
    """``array<double>`` to an MLlib dense vector; a null array stays null instead of failing."""
    from pyspark.ml.functions import array_to_vector

    return F.when(col.isNotNull(), array_to_vector(col))
