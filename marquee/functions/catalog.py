"""Expressions that decode the raw catalog and match genre filters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    regexp_substr,
    split,
    substring_index,
)

from marquee.schemas import GENRE_FLAGS, GENRES, UNKNOWN

PRIMARY_GENRES = (*GENRES, UNKNOWN)


def decode_genres() -> Column:
    """Return the pipe-delimited names of the genres whose flag is 1, or ``Unknown`` if there are none."""
    genre_exprs = ", ".join(
        f"if({flag} = 1, '{genre}', NULL)" for flag, genre in zip(GENRE_FLAGS, GENRES)
    )
    return expr(f"coalesce(nullif(concat_ws('|', {genre_exprs}), ''), '{UNKNOWN}')")


def primary_genre(genres: Column | str) -> Column:
    """Return the first genre in a pipe-delimited genre string."""
    return substring_index(genres, "|", 1)


def genre_list(genres: Column | str) -> Column:
    """Split a pipe-delimited genre string into an array."""
    return split(genres, r"\|")


def release_year(release_date: Column | str) -> Column:
    """Extract the first four consecutive digits of a date in any format as a string, or ``Unknown`` if absent."""
    return coalesce(regexp_substr(release_date, lit("[0-9]{4}")), lit(UNKNOWN))


def genre_code(genre: Column | str) -> Column:
    """Return the zero-based index of a primary genre, which is its bit position in :func:`genre_bitmask`."""
    genre_names = expr(
        "array(" + ", ".join(f"'{name}'" for name in PRIMARY_GENRES) + ")"
    )
    return (
        array_position(genre_names, col(genre) if isinstance(genre, str) else genre) - 1
    ).cast("int")


def genre_bitmask(filter_col: str) -> Column:
    """Encode the genre filter in array column ``filter_col`` as a bitmask with one bit per primary genre.

    A null or empty filter matches all genres. Names must match exactly; order and duplicates are ignored,
    so equivalent filters produce the same mask.
    """
    bit_exprs = (
        f"if(array_contains({filter_col}, '{name}'), {1 << code}, 0)"
        for code, name in enumerate(PRIMARY_GENRES)
    )
    all_genres_mask = (1 << len(PRIMARY_GENRES)) - 1
    return expr(
        f"if(array_size({filter_col}) > 0, {' + '.join(bit_exprs)}, {all_genres_mask})"
    )
