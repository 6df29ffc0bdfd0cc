"""Vector arithmetic on array columns, in double precision.

Sums are unrolled to stay within whole-stage codegen, which ``aggregate`` and ``zip_with`` do not support.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Return the dot product of two array columns of length ``rank``."""
    return expr(
        "0D + "
        + " + ".join(f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(rank))
    )


def norm(vector_col: str, rank: int) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return sqrt(dot(vector_col, vector_col, rank))


def distance(left_col: str, right_col: str, rank: int) -> Column:
    """Return the Euclidean distance between two array columns."""
    return sqrt(
        expr(
            " + ".join(
                f"pow(double({left_col}[{i}]) - {right_col}[{i}], 2)"
                for i in range(rank)
            )
        )
    )


def mean_vector(vector_col: str, rank: int) -> Column:
    """Aggregate an array column into its element-wise mean."""
    return expr(
        "array(" + ", ".join(f"avg({vector_col}[{i}])" for i in range(rank)) + ")"
    )


def is_nonzero_vector(vector_col: str) -> Column:
    """Check whether an array column has a nonzero component, as cosine similarity requires."""
    return expr(f"array_max({vector_col}) > 0 OR array_min({vector_col}) < 0")


def round_to_six_decimals(value: str) -> Column:
    """Round ``value`` half up to six decimals, with a tolerance so ties round up despite floating-point error."""
    return expr(
        f"signum({value}) * floor(abs({value}) * 1e6 + (0.5D + 1e-9)) / 1e6 + 0D"
    )
