"""Column expressions over embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector of doubles to unit norm. The components of a zero vector become null."""

    def divide_by_norm(sum_of_squares: Column) -> Column:
        return F.transform(vector, lambda x: F.try_divide(x, F.sqrt(sum_of_squares)))

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors of the same dimension."""
    return l2_norm(F.zip_with(left, right, lambda x, y: x - y))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or to null if that doesn't fit in a 64-bit integer."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def get_count_and_dimension(df: DataFrame, vector_col: str) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension (at least 1)."""
    count, dimension = df.agg(F.count("*"), F.max(F.array_size(vector_col))).first()
    return count, dimension or 1
