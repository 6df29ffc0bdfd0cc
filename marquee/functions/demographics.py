"""Expressions that bucket users by age and map gender codes to labels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, when

# The dashboard's age bands: seven edges and the labels of the six bands between them.
AGE_EDGES = (0, 18, 25, 35, 45, 55, 100)
AGE_LABELS = ("<18", "18-24", "25-34", "35-44", "45-54", "55+")


def age_band(age_col: str, closed_right: bool = True) -> Column:
    """Return the one-based age band index for ``age_col``, or null if the age is out of range.

    The dashboard uses right-closed intervals, which puts 18 in ``<18``. With ``closed_right=False`` the
    intervals match their labels.
    """
    lower_op, upper_op = (">", "<=") if closed_right else (">=", "<")
    cases = (
        f"WHEN {age_col} {lower_op} {low} AND {age_col} {upper_op} {high} THEN {band}"
        for band, (low, high) in enumerate(zip(AGE_EDGES, AGE_EDGES[1:]), start=1)
    )
    return expr(f"CASE {' '.join(cases)} END")


def age_label(band: Column) -> Column:
    """Return the label for an :func:`age_band` index."""
    return get(lit(list(AGE_LABELS)), band - 1)


def gender_label(code: Column, other: str | None = None) -> Column:
    """Map ``M`` to ``Male`` and ``F`` to ``Female``. Other codes map to ``other`` if given, or pass through."""
    return (
        when(code == "M", "Male")
        .when(code == "F", "Female")
        .otherwise(code if other is None else other)
    )
