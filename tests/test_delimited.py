"""Tests for reading the three delimited formats from files and landing tables. The malformed lines are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from marquee.operators import merging, quality
from marquee.sources import delimited
from tests import brute_force, samples
from tests.comparing import rows


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_movie_lines_match_reference_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [
        line.decode("latin-1")
        for _, _, line in samples.read_rows(data_dir, "movie_lines")
    ]
    expected = [brute_force.movie_fields(line) for line in lines if line.strip(" \t")]
    assert Counter(rows(delimited.read_movies(spark, data_dir))) == Counter(expected)


@pytest.mark.parametrize(
    "line_format, parse",
    [
        (delimited.RATING_FORMAT, brute_force.rating_fields),
        (delimited.MOVIE_FORMAT, brute_force.movie_fields),
        (delimited.USER_FORMAT, brute_force.user_fields),
    ],
)
def test_random_lines_match_reference_parser(spark, line_format, parse):
    rng = random.Random(2)
    tokens = [
        *[line_format.separator] * 4,
        '"',
        '"',
        '""',
        "1",
        "07",
        "9" * 9,
        "-",
        ".",
        " ",
        "\\",
        "é",
        "\x85",
        "\0",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(20_000)]
    lines = spark.createDataFrame(enumerate(texts), "line_id bigint, line_text string")
    expected = [
        (line_id, text, *parse(text))
        for line_id, text in enumerate(texts)
        if text.strip(" \t")
    ]
    assert rows(delimited.parse_lines(lines, line_format)) == expected


def test_only_fully_quoted_fields_are_unquoted(spark, awkward_dir):
    titles = dict(rows(delimited.read_movies(spark, awkward_dir), "movie_id", "title"))
    assert titles[2] == 'Pipe | and "quotes"'
    assert titles[3] == 'Bare "quoted" word\\'
    assert titles[4] == '"Half" quoted "title"'
    assert titles[5] == '"never closed'
    assert titles[6] is None


@pytest.mark.parametrize(
    "read, line_format",
    [
        (delimited.read_ratings, delimited.RATING_FORMAT),
        (delimited.read_movies, delimited.MOVIE_FORMAT),
        (delimited.read_users, delimited.USER_FORMAT),
    ],
)
def test_files_and_landing_table_return_same_rows(
    spark, awkward_dir, tmp_path, read, line_format
):
    samples.write_delivered_files(awkward_dir, line_format.landing_table, tmp_path)
    (tmp_path / "notes.txt").write_text("1\t2\t3\t4\n")
    assert rows(read(spark, str(tmp_path))) == rows(read(spark, awkward_dir))


def test_reads_files_matching_custom_glob(spark, tmp_path):
    (tmp_path / "monday.tsv").write_text("1\t2\t3\t4\n")
    assert rows(delimited.read_ratings(spark, str(tmp_path), files="*.tsv")) == [
        (1, 2, 3.0)
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for name in "ba":
        (tmp_path / name).write_text("".join(f"{name}{i:04}\r\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        numbered_lines = rows(
            delimited.read_lines(spark, str(tmp_path)), "line_id", "line_text"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered_lines == list(
        enumerate((f"{name}{i:04}" for name in "ab" for i in range(3000)), 1)
    )


def test_file_read_uses_single_scan_and_no_shuffle(spark, tmp_path):
    (tmp_path / "u.data").write_text("1\t2\t3\t4\n")
    plan = (
        delimited.read_ratings(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "read, name, good, bad",
    [
        (delimited.read_ratings, "u.data", "1\t2\t9.5\t4", "x\t2\t3\t4"),
        (delimited.read_ratings, "u.data", "1\t2\t3\t4", "1\t2\t3\tsoon"),
        (delimited.read_ratings, "u.data", "1\t2\t3\t4", "1\t2\t3\t4\t5"),
        (delimited.read_users, "u.user", "1||||", "1|old|M|baker|1"),
        (delimited.read_users, "u.user", "1|30|M|baker|01002", "|30|M|baker|1"),
        (
            delimited.read_movies,
            "u.item",
            '1|"A|B"|||' + "|0" * 19,
            "1|A|B|||" + "|0" * 19,
        ),
    ],
)
def test_strict_mode_fails_only_on_malformed_lines(
    spark, tmp_path, read, name, good, bad
):
    (tmp_path / name).write_text(f"{good}\n\n")
    assert read(spark, str(tmp_path), strict=True).count() == 1
    (tmp_path / name).write_text(f"{good}\n{bad}\n")
    assert read(spark, str(tmp_path)).count() == 2
    with pytest.raises(PySparkException, match="Malformed line"):
        read(spark, str(tmp_path), strict=True).count()


@pytest.mark.parametrize("place", ["", "nowhere"])
def test_missing_file_raises_error(spark, tmp_path, place):
    with pytest.raises(FileNotFoundError, match="u.data"):
        delimited.read_ratings(spark, str(tmp_path / place))


def test_rejected_lines_include_reason(spark, awkward_dir):
    lines = delimited.read_delivered_lines(spark, awkward_dir, delimited.RATING_FORMAT)
    reasons = dict(
        rows(quality.get_rejected_rating_lines(lines), "line_text", "reason")
    )
    assert "" not in reasons and " \t " not in reasons
    assert reasons["1,2,3,4"] == reasons["1\t2\t3\t4\textra"] == "bad_shape"
    assert reasons["1\t2\t3\t"] == reasons["1\t2\tNaN\t4"] == "bad_value"
    assert reasons["1\t2\t5.00000001\t4"] == "off_scale"

    lines = delimited.read_delivered_lines(spark, awkward_dir, delimited.USER_FORMAT)
    assert rows(merging.get_rejected_profile_lines(lines), "line_text", "reason") == [
        ("4|20|M|clerk", "bad_shape"),
        ("5|20|M|clerk|1|extra", "bad_shape"),
        ("id|age|gender|occupation|zip", "bad_value"),
    ]
