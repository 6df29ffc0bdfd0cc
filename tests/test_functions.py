"""Edge-case tests for column expressions."""

import unicodedata

import pytest
from pyspark.sql.functions import col, lit

from marquee.functions import catalog, demographics, display
from marquee.operators.catalog import (
    build_movie_catalog,
    get_movie_id_by_title,
    get_movie_title_by_id,
)
from marquee.schemas import MOVIES_SCHEMA
from tests.comparing import rows
from tests.samples import movie

VALUE_COLUMN = "value"


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame(
        [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_movie_catalog_decodes_raw_rows_and_supports_lookups(spark):
    raw_rows = [
        movie(7, "Twin (2001)", "Sci-Fi", "Action"),
        movie(3, "Twin (2001)", date=None),
        movie(9, None, "Western", date="09031995"),
    ]
    catalog_df = build_movie_catalog(spark.createDataFrame(raw_rows, MOVIES_SCHEMA))
    assert rows(catalog_df) == [
        (3, "Twin (2001)", "Unknown", "Unknown", "Unknown"),
        (7, "Twin (2001)", "Action|Sci-Fi", "Action", "1995"),
        (9, None, "Western", "Western", "0903"),
    ]
    assert rows(get_movie_id_by_title(catalog_df, "Twin (2001)")) == [
        ("Twin (2001)", 3)
    ]
    assert rows(get_movie_id_by_title(catalog_df, "twin (2001)")) == []
    assert rows(get_movie_title_by_id(catalog_df, 7)) == [(7, "Twin (2001)")]


def test_equivalent_genre_filters_have_same_bitmask(spark):
    genre_filters = [
        None,
        [],
        ["War", "Action"],
        ["Action", None, "War", "War", "war"],
        [None],
        ["Unknown"],
    ]
    (
        null_mask,
        empty_mask,
        two_genre_mask,
        equivalent_mask,
        null_element_mask,
        unknown_mask,
    ) = evaluate(
        spark, catalog.genre_bitmask(VALUE_COLUMN), genre_filters, "array<string>"
    )
    assert null_mask == empty_mask == 2**19 - 1
    assert two_genre_mask == equivalent_mask == 2**0 + 2**16
    assert (null_element_mask, unknown_mask) == (0, 2**18)


def test_scores_are_capped_and_stars_round_half_to_even(spark):
    scores = [5.7, 4.5, 3.5, 4.125, -0.7, None]
    score_col = display.display_score(col(VALUE_COLUMN))
    assert evaluate(spark, score_col, scores, "float") == [
        5.0,
        4.5,
        3.5,
        4.12,
        -0.7,
        None,
    ]
    assert evaluate(
        spark, display.star_rating(score_col), [*scores, -3e38], "float"
    ) == [
        "★★★★★",
        "★★★★☆",
        "★★★★☆",
        "★★★★☆",
        "☆☆☆☆☆",
        None,
        "☆☆☆☆☆",
    ]
    assert evaluate(
        spark, display.star_rating(score_col, padded=False), [2.5, 0.5], "float"
    ) == ["★★", ""]


def test_similarity_pct_rounds_down_without_float_error(spark):
    assert evaluate(
        spark,
        display.similarity_pct(col(VALUE_COLUMN), lit(100)),
        [29, 57, 100],
        "bigint",
    ) == [29, 57, 100]


def test_titles_are_truncated_by_code_points(spark):
    titles = ["x" * 20, "🎬" * 21, None]
    assert evaluate(
        spark, display.short_title(col(VALUE_COLUMN)), titles, "string"
    ) == ["x" * 20, "🎬" * 20 + "...", None]


def test_title_case_follows_unicode(spark):
    words = [
        "self-employed",
        "3d modeller",
        "BAKER",
        "ship's cook ",
        "ÉBÉNISTE",
        "straße",
        "ßx",
        "ΟΔΟΣ ΑΣ",
        "",
    ]
    words += ["a\tb\nc", "ébéniste", "中a文b", "ǆa", "ﬁsher", "İZMİR", "Σ ΑΣ'Α"]
    chars = [
        chr(code)
        for code in range(0x20, 0x2200)
        if unicodedata.ucd_3_2_0.category(chr(code)) != "Cn"
    ]
    texts = words + [f"{char}b A{char}b a{char}" for char in chars]
    results = evaluate(spark, display.title_case(col(VALUE_COLUMN)), texts, "string")
    assert [
        (text, result) for text, result in zip(texts, results) if result != text.title()
    ] == []


@pytest.mark.parametrize(
    "closed_right, labels",
    [
        (True, [None, "<18", "18-24", "45-54", "55+", None, None]),
        (False, ["<18", "18-24", "25-34", "55+", None, None, None]),
    ],
)
def test_age_band_boundaries_respect_closed_right(spark, closed_right, labels):
    label_col = demographics.age_label(
        demographics.age_band(VALUE_COLUMN, closed_right)
    )
    assert evaluate(spark, label_col, [0, 18, 25, 55, 100, 101, None], "int") == labels
