"""Tests for train/test splits of the ratings and the baselines evaluated on them."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.inputs import InputTables
from marquee.jobs import training
from marquee.model import baselines
from marquee.operators import splits
from marquee.queries import accuracy
from marquee.schemas import RATINGS_SCHEMA
from marquee.sources.results import read_csv
from tests import brute_force
from tests.comparing import rows
from tests.limits import simulate_cluster
from tests.samples import read_rows


def test_hash_split_is_independent_of_partitioning(spark, awkward_dir):
    train, test = splits.train_test_split(
        InputTables(spark, awkward_dir).ratings.repartition(5)
    )
    assert [rows(train), rows(test)] == [
        sorted(subset) for subset in brute_force.read_train_test_split(awkward_dir)
    ]


def test_random_split_is_complete_and_deterministic(spark, medium_dir, tmp_path):
    summary = rows(training.random_split_summary(spark, medium_dir, str(tmp_path)))
    train, test = (
        read_rows(str(tmp_path), split_name) for split_name in ("train", "test")
    )
    total = len(train) + len(test)
    assert Counter(train + test) == Counter(read_rows(medium_dir, "ratings"))
    assert abs(len(test) - total / 5) <= 2 * math.sqrt(total)
    assert summary == [
        ("test", len(test), 100 * len(test) / total),
        ("train", len(train), 100 * len(train) / total),
    ]
    assert (
        rows(training.random_split_summary(spark, medium_dir, str(tmp_path))) == summary
    )


def test_random_split_is_independent_of_partitioning(spark, awkward_dir):
    ratings = InputTables(spark, awkward_dir).ratings
    results = []
    for cores in (4, 3):
        with simulate_cluster(spark, cores):
            results.append(
                [
                    rows(subset)
                    for subset in splits.random_split(ratings.repartition(cores))
                ]
            )
    assert (
        results[0]
        == results[1]
        != [rows(subset) for subset in splits.random_split(ratings, seed=1)]
    )
    assert Counter(results[0][0] + results[1][1]) == Counter(rows(ratings))


def test_random_split_assigns_duplicate_rows_independently(spark):
    duplicates = spark.range(250_000).selectExpr(
        "1 AS user_id", "int(NULL) AS movie_id"
    )
    summary = dict(
        rows(
            splits.split_summary(splits.assign_random_split(duplicates)),
            "side",
            "num_rows",
        )
    )
    assert sum(summary.values()) == 250_000 and abs(summary["test"] - 50_000) <= 1000


def test_hash_split_rejects_non_integer_percentage(spark, awkward_dir):
    with pytest.raises(ValueError, match="whole percentage"):
        splits.train_test_split(InputTables(spark, awkward_dir).ratings, 0.999)


@pytest.mark.parametrize(
    "times",
    [[5], [3, 3, 3, 3, 9], [-(2**63), *range(0, 10**7, 997), 2**63 - 1]],
    ids=len,
)
def test_temporal_split_uses_exact_cutoff(spark, times):
    ratings = spark.createDataFrame(
        [*((1, 1, 3.0, time) for time in times), (1, 1, None, 0)], RATINGS_SCHEMA
    )
    train, test, cutoff = splits.temporal_split(ratings)
    assert cutoff == times[-(-4 * len(times) // 5) - 1]
    assert (
        train.count()
        == len(times) - test.count()
        == sum(time <= cutoff for time in times)
    )


@pytest.mark.parametrize("by", ["user_id", "movie_id"])
def test_stratified_split_applies_exact_fraction_per_stratum(
    spark, awkward_dir, either_size, by
):
    strata = defaultdict(list)
    split = splits.stratified_split(InputTables(spark, awkward_dir).ratings, by, 0.7)
    for key, row_no, split_name in rows(split, by, "row_no", "side"):
        strata[key].append((row_no, split_name))
    for assignments in strata.values():
        num_train = -(-7 * len(assignments) // 10)
        assert assignments == [
            (n, "train" if n <= num_train else "test")
            for n in range(1, len(assignments) + 1)
        ]


@pytest.mark.parametrize("fraction", [0, 1, 80])
def test_hash_split_rejects_out_of_range_fraction(spark, awkward_dir, fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.train_test_split(InputTables(spark, awkward_dir).ratings, fraction)


def test_random_baseline_is_uniform_and_deterministic_per_pair(spark, medium_dir):
    baseline_df = accuracy.baseline_random(spark, medium_dir)
    assert rows(baseline_df.drop("prediction")) == sorted(
        brute_force.read_train_test_split(medium_dir)[1]
    )
    assert rows(
        baselines.baseline_random(baseline_df.drop("prediction").repartition(3))
    ) == rows(baseline_df)
    predictions = set(rows(baseline_df, "user_id", "movie_id", "prediction"))
    assert len(predictions) == len({row[:2] for row in predictions})
    expected_count = pytest.approx(
        len(predictions) / 5, abs=2 * math.sqrt(len(predictions))
    )
    assert Counter(row[2] for row in predictions) == dict.fromkeys(
        [1, 2, 3, 4, 5], expected_count
    )


def test_bias_baseline_matches_reference_implementation(
    spark, awkward_dir, either_size, tmp_path
):
    train, test = brute_force.read_train_test_split(awkward_dir)
    mean = np.mean([rating for _, _, rating in train])

    def compute_biases(ratings, other_biases):
        residuals = defaultdict(list)
        for key, other_key, rating in ratings:
            residuals[key].append(
                rating - mean - other_biases.get(other_key, (0, 0))[1]
            )
        return {
            key: (len(values), sum(values) / (len(values) + 10))
            for key, values in residuals.items()
        }

    users = {}
    for _ in range(10):
        movies = compute_biases(brute_force.swap_user_and_movie(train), users)
        users = compute_biases(train, movies)
    expected = [
        (kind, key, n, pytest.approx(bias), pytest.approx(mean))
        for kind, biases in (("movie", movies), ("user", users))
        for key, (n, bias) in sorted(biases.items())
    ]
    assert rows(training.bias_baseline(spark, awkward_dir, str(tmp_path))) == expected

    errors = np.array(
        [
            mean + users.get(u, (0, 0))[1] + movies.get(m, (0, 0))[1] - r
            for u, m, r in test
        ]
    )
    schema = "num_scored bigint, num_dropped bigint, rmse double, mae double, r2 double"
    report = read_csv(spark, str(tmp_path), "bias_metrics", schema).first()
    assert report[:4] == pytest.approx(
        (len(test), 0, brute_force.rmse(errors), np.abs(errors).mean())
    )
