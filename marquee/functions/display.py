"""Expressions that format scores and text for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    concat,
    length,
    lit,
    pandas_udf,
    repeat,
    rint,
    rpad,
    when,
)

from marquee.kernels import text as kernel
from marquee.schemas import MAX_STARS

FILLED_STAR = "★"
EMPTY_STAR = "☆"


def display_score(score: Column, digits: int = 2) -> Column:
    """Round a score half to even and cap it at ``MAX_STARS``. No lower bound is applied."""
    rounded = bround(score.cast("double"), digits)
    return when(score >= MAX_STARS, float(MAX_STARS)).otherwise(rounded)


def star_rating(score: Column, padded: bool = True) -> Column:
    """Render a display score as whole stars, rounded half to even. If ``padded``, pad to five with empty stars."""
    filled_stars = repeat(
        lit(FILLED_STAR), when(score < 0, 0).otherwise(rint(score)).cast("int")
    )
    return rpad(filled_stars, MAX_STARS, EMPTY_STAR) if padded else filled_stars


def similarity_pct(co_count: Column, total_count: Column) -> Column:
    """``co_count`` as a whole percentage of ``audience``, rounded down in integer arithmetic."""
    return call_function("div", co_count * 100, total_count).cast("int")


def short_title(title: Column, width: int = 20) -> Column:
    """Truncate a title to ``width`` characters, appending ``...`` if it was longer."""
    return when(
        length(title) > width, concat(title.substr(1, width), lit("..."))
    ).otherwise(title)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``self-employed`` becomes ``Self-Employed``.

    Spark's ``initcap`` starts a word only after a space, so this is a vectorised Python function.
    """
    return pandas_udf(kernel.title_case, "string")(text)
