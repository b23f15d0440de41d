"""Double-precision arithmetic on factor vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two array columns of length ``rank``; null if either is null.

    The sum is unrolled because ``aggregate`` and ``zip_with`` do not support code generation.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank))
    )


def squared_distance(left: str, right: str, rank: int) -> Column:
    """Compute the squared Euclidean distance between two array columns of length ``rank``."""
    return F.expr(
        " + ".join(f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(rank))
    )


def unit_vector(vector: str, rank: int) -> Column:
    """Normalize a nonzero vector to unit L2 norm."""
    norm = F.sqrt(dot(vector, vector, rank))
    return F.array(*(F.col(vector)[i] / norm for i in range(rank)))


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether a vector has a nonzero element, as cosine similarity requires."""
    return (F.array_min(vector) != 0) | (F.array_max(vector) != 0)


def aggregate_elementwise(agg_func: str, vector: str, size: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` or ``avg`` element-wise to an array column."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({vector}[{i}])' for i in range(size))})"
    )
