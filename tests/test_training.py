"""Tests comparing the factor model with reference least squares and MLlib's ALS, which has the same objective."""

from collections import Counter, defaultdict
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS

from marquee.inputs import InputTables
from marquee.jobs import recommender
from marquee.jobs import training as jobs
from marquee.kernels import least_squares, rating_blocks
from marquee.model import evaluation, recommend, training
from marquee.model.factors import FactorModel
from marquee.model.matrix import AlsSettings, RatingMatrix
from marquee.operators.splits import drop_incomplete_ratings, random_split
from marquee.queries import accuracy, recommendations
from marquee.sources.delimited import read_ratings
from marquee.sources.results import read_results
from tests import brute_force
from tests.brute_force import errors, rmse
from tests.comparing import rows
from tests.limits import simulate_cluster
from tests.samples import read_rows, write_delivered_files, write_tables


def collect_factors(model: FactorModel) -> list[dict]:
    factor_dfs = (model.user_factors, model.movie_factors)
    return [
        {row[0]: np.array(row.features) for row in df.collect()} for df in factor_dfs
    ]


def fit_mllib_factors(spark, ratings: list[tuple], **settings) -> list[dict]:
    """Fit MLlib ALS and return its user and movie factors, mapping ids to its 32-bit range and back."""
    users, movies, values = zip(*ratings)
    (user_ids, users), (movie_ids, movies) = (
        np.unique(ids, return_inverse=True) for ids in (users, movies)
    )
    train_df = spark.createDataFrame(
        zip(users.tolist(), movies.tolist(), values), "user int, item int, rating float"
    )
    model = ALS(
        **{"rank": 20, "maxIter": 15, "regParam": 0.1, "seed": 42, **settings}
    ).fit(train_df)
    ids_and_factors = ((user_ids, model.userFactors), (movie_ids, model.itemFactors))
    return [
        {int(ids[row.id]): np.array(row.features) for row in df.collect()}
        for ids, df in ids_and_factors
    ]


@pytest.fixture(scope="module")
def split(medium_dir):
    return brute_force.read_train_test_split(medium_dir)


@pytest.fixture(scope="module")
def mllib_fit(spark, split):
    return fit_mllib_factors(spark, split[0])


def test_model_rmse_matches_mllib(spark, medium_dir, split, mllib_fit, tmp_path):
    result_df = jobs.train_factor_model(spark, medium_dir, str(tmp_path))
    counts = Counter(
        key
        for user_id, movie_id, _ in split[0]
        for key in (("user", user_id), ("movie", movie_id))
    )
    assert rows(result_df, "kind", "id", "num_ratings") == sorted(
        (*key, n) for key, n in counts.items()
    )
    model = FactorModel.load(spark, str(tmp_path))
    assert model.rank == 20
    for subset in split:
        assert rmse(errors(subset, *collect_factors(model))) == pytest.approx(
            rmse(errors(subset, *mllib_fit)), rel=0.02
        )


def test_holdout_predictions_drop_cold_start_rows(spark, medium_dir, split, mllib_fit):
    users, movies = mllib_fit
    predictions = rows(accuracy.holdout_predictions(spark, medium_dir))
    assert [row[:3] for row in predictions] == sorted(
        row for row in split[1] if row[0] in users and row[1] in movies
    )
    residuals = [prediction - rating for _, _, rating, prediction in predictions]
    assert rmse(residuals) == pytest.approx(
        rmse(errors(split[1], users, movies)), rel=0.02
    )


def test_model_outperforms_baselines_on_same_rows(spark, medium_dir, split, mllib_fit):
    train, test = split
    users, movies = mllib_fit
    ratings_by_user = defaultdict(list)
    for user_id, _, rating in train:
        ratings_by_user[user_id].append(rating)
    scored = [row for row in test if row[0] in users and row[1] in movies]
    labels = np.array([rating for _, _, rating in scored])
    mean = np.mean([rating for _, _, rating in train])
    expected = {
        "als": (errors(test, users, movies), 0.02),
        "global_mean": (mean - labels, 1e-9),
        "random": (np.arange(1, 6)[:, None] - labels, 0.03),
        "user_mean": (
            np.array([np.mean(ratings_by_user[user_id]) for user_id, _, _ in scored])
            - labels,
            1e-9,
        ),
    }
    results = {
        row.method: row
        for row in accuracy.model_comparison(spark, medium_dir).collect()
    }
    assert results.keys() == expected.keys()
    for method, (residuals, tolerance) in expected.items():
        row, baseline = results[method], results["global_mean"]
        assert row.num_rows == len(scored)
        assert (row.rmse, row.mae) == pytest.approx(
            (rmse(residuals), np.abs(residuals).mean()), rel=tolerance
        )
        assert (row.rmse_delta, row.mae_delta) == (
            row.rmse - baseline.rmse,
            row.mae - baseline.mae,
        )
    assert min(results.values(), key=lambda row: row.rmse).method == "als"


def test_learning_curve_matches_separate_fits(spark, awkward_dir, either_size):
    train, test = brute_force.read_train_test_split(awkward_dir)
    train_df = spark.createDataFrame(
        train, "user_id bigint, movie_id bigint, rating float"
    ).repartition(3)
    curve = rows(accuracy.learning_curve(spark, awkward_dir, AlsSettings(max_iter=3)))
    assert [point[0] for point in curve] == [1, 2, 3]
    for point in (curve[0], curve[-1]):
        factors = collect_factors(
            training.train_als(train_df, AlsSettings(max_iter=point[0]))
        )
        train_errors = errors(train, *factors)
        test_errors = errors(test, *factors)
        assert point[1:] == pytest.approx(
            (
                len(train_errors),
                len(test_errors),
                rmse(train_errors),
                rmse(test_errors),
            ),
            rel=1e-5,
        )


def test_tuning_matches_separate_fits_without_test_set_leakage(spark, small_dir):
    train, _ = brute_force.read_train_test_split(small_dir)
    fit_rows = [row for row in train if brute_force.bucket(*row[:2]) < 64]
    validation_rows = [row for row in train if brute_force.bucket(*row[:2]) >= 64]
    trials = rows(accuracy.tune_factor_model(spark, small_dir))
    assert [trial[:2] for trial in trials] == [
        (10, 0.1),
        (10, 0.2),
        (20, 0.1),
        (20, 0.2),
    ]
    for (
        rank,
        reg_param,
        num_fit_rows,
        num_validation_rows,
        validation_rmse,
        is_best,
    ) in trials:
        residuals = errors(
            validation_rows,
            *fit_mllib_factors(spark, fit_rows, rank=rank, regParam=reg_param),
        )
        assert (num_fit_rows, num_validation_rows) == (len(fit_rows), len(residuals))
        assert validation_rmse == pytest.approx(rmse(residuals), rel=0.05)
        assert is_best == (validation_rmse == min(trial[4] for trial in trials))


def test_implicit_factors_match_dense_solution(spark, awkward_dir, either_size):
    settings = AlsSettings(max_iter=2, implicit=True)
    ratings = InputTables(spark, awkward_dir).ratings
    prev_users, _ = collect_factors(
        training.train_als(ratings, AlsSettings(max_iter=1, implicit=True))
    )
    users, movies = collect_factors(training.train_als(ratings, settings))
    positives = [
        row for row in brute_force.read_complete_ratings(awkward_dir) if row[2] > 0
    ]
    for entries, solved, fixed in (
        (positives, users, movies),
        (brute_force.swap_user_and_movie(positives), movies, prev_users),
    ):
        ratings_by_pair = defaultdict(list)
        for key, other_key, rating in entries:
            ratings_by_pair[key, other_key].append(rating)
        fixed_matrix = np.array(list(fixed.values()))
        for key, vector in solved.items():
            means = np.array(
                [
                    np.mean(ratings_by_pair.get((key, other_key), 0))
                    for other_key in fixed
                ]
            )
            lhs = (
                fixed_matrix.T * (1 + means)
            ) @ fixed_matrix + 0.1 * np.count_nonzero(means) * np.eye(20)
            assert vector == pytest.approx(
                np.linalg.solve(lhs, fixed_matrix.T @ ((1 + means) * (means > 0))),
                abs=1e-4,
            )


def test_implicit_recommendation_recall_is_comparable_to_mllib(
    spark, medium_dir, split
):
    train, test = ([row for row in subset if row[2] > 0] for subset in split)
    ratings_by_pair = defaultdict(list)
    for user_id, movie_id, rating in train:
        ratings_by_pair[user_id, movie_id].append(rating)
    means = [
        (*pair, float(np.mean(values))) for pair, values in ratings_by_pair.items()
    ]
    users, movies = fit_mllib_factors(spark, means, implicitPrefs=True)
    movie_ids = np.array(list(movies))
    matrix = np.array(list(movies.values()))
    mllib_recs = set()
    for user_id, vector in users.items():
        ranked = (
            (user_id, movie_id)
            for movie_id in movie_ids[np.argsort(-matrix @ vector)].tolist()
        )
        mllib_recs.update([pair for pair in ranked if pair not in ratings_by_pair][:10])
    recs = set(
        rows(
            recommendations.implicit_feedback_recommendations(spark, medium_dir),
            "user_id",
            "movie_id",
        )
    )
    test_pairs = {row[:2] for row in test}
    assert len(recs) == len(mllib_recs) and recs.isdisjoint(ratings_by_pair)
    assert len(recs & test_pairs) >= 0.9 * len(mllib_recs & test_pairs)


def test_fold_in_matches_least_squares_solution(spark, awkward_dir, either_size):
    users, movies = (
        brute_force.vectors(awkward_dir, table)
        for table in ("user_factors", "movie_factors")
    )
    new_user_ratings = [
        row
        for row in brute_force.read_complete_ratings(awkward_dir)
        if row[0] not in users and row[1] in movies
    ]
    counts = Counter(row[0] for row in new_user_ratings)
    expected = [
        (user_id, dim, pytest.approx(weight, abs=1e-10), counts[user_id])
        for user_id, vector in sorted(
            brute_force.least_squares(new_user_ratings, movies).items()
        )
        for dim, weight in enumerate(vector, start=1)
    ]
    assert rows(recommendations.fold_in_new_users(spark, awkward_dir)) == expected


def compute_reference_refit_report(data_dir: str, iterations: int) -> list[tuple]:
    movies = brute_force.vectors(data_dir, "movie_factors")
    ratings = [
        row for row in brute_force.read_complete_ratings(data_dir) if row[1] in movies
    ]
    for _ in range(iterations):
        users = brute_force.least_squares(ratings, movies)
        movies = brute_force.least_squares(
            brute_force.swap_user_and_movie(ratings), users
        )
    report = []
    for kind, key_index, factors in (("movie", 1, movies), ("user", 0, users)):
        for key, vector in sorted(factors.items()):
            residuals = errors(
                [row for row in ratings if row[key_index] == key], users, movies
            )
            metrics = (
                pytest.approx(value, abs=1e-8)
                for value in (np.linalg.norm(vector), rmse(residuals))
            )
            report.append((kind, key, len(residuals), *metrics))
    return report


def test_warm_start_matches_reference_implementation(spark, awkward_dir, either_size):
    assert rows(
        jobs.warm_start_refit(spark, awkward_dir)
    ) == compute_reference_refit_report(awkward_dir, 15)


def test_warm_start_preserves_rank_of_stored_factors(spark, awkward_dir):
    report = jobs.warm_start_refit(
        spark, awkward_dir, settings=AlsSettings(rank=5, max_iter=1)
    )
    assert rows(report) == compute_reference_refit_report(awkward_dir, 1)


def test_training_recovers_from_task_failures_and_cache_loss(
    spark, awkward_dir, monkeypatch
):
    def fail_on_first_attempt(task):
        def wrapper(*args, **kwargs):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("This failure is made up for the test")
            return task(*args, **kwargs)

        return wrapper

    def clear_cache_and_iterate(*args):
        spark.catalog.clearCache()
        return original_iterate(*args)

    original_iterate = RatingMatrix.iterate
    monkeypatch.setattr(RatingMatrix, "iterate", clear_cache_and_iterate)
    monkeypatch.setattr(
        rating_blocks, "pack_blocks", fail_on_first_attempt(rating_blocks.pack_blocks)
    )
    monkeypatch.setattr(
        least_squares, "solve_movies", fail_on_first_attempt(least_squares.solve_movies)
    )
    report = jobs.warm_start_refit(spark, awkward_dir, settings=AlsSettings(max_iter=3))
    assert rows(report) == compute_reference_refit_report(awkward_dir, 3)


def test_interrupted_refit_resumes_from_last_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_iterate, calls = RatingMatrix.iterate, []

    def fail_on_seventh_call(*args):
        calls.append(args)
        if len(calls) == 7:
            raise InterruptedError
        return original_iterate(*args)

    monkeypatch.setattr(RatingMatrix, "iterate", fail_on_seventh_call)
    settings = AlsSettings(max_iter=8)
    with pytest.raises(InterruptedError):
        jobs.warm_start_refit(spark, awkward_dir, str(tmp_path), settings)
    for _ in range(2):
        assert rows(
            jobs.warm_start_refit(spark, awkward_dir, str(tmp_path), settings)
        ) == compute_reference_refit_report(awkward_dir, 8)
        assert len(calls) == 7 + 3


def test_retraining_recommends_unseen_movies_and_trains_once_per_input(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    settings = AlsSettings(max_iter=3)
    recs = rows(
        jobs.retrain_and_recommend_unseen(spark, awkward_dir, output_dir, settings)
    )
    report = spark.read.csv(f"{output_dir}/training_metrics", header=True).first()
    users, movies = collect_factors(FactorModel.load(spark, report.model_folder))
    ratings = brute_force.read_complete_ratings(awkward_dir)
    assert float(report.rmse) == pytest.approx(rmse(errors(ratings, users, movies)))

    seen = {row[:2] for row in ratings}
    catalog = read_rows(awkward_dir, "movies")
    expected = []
    for user_id, vector in sorted(users.items()):
        unseen = [
            row[0]
            for row in catalog
            if row[0] in movies and (user_id, row[0]) not in seen
        ]
        top_k = sorted(
            (-float(np.float32(vector @ movies[movie_id])), movie_id)
            for movie_id in unseen
        )[:10]
        expected += [
            (user_id, rank, movie_id, -neg_score)
            for rank, (neg_score, movie_id) in enumerate(top_k, start=1)
        ]
    assert recs == expected

    monkeypatch.setattr(
        RatingMatrix, "iterate", lambda *_: pytest.fail("trained again")
    )
    assert (
        rows(
            jobs.retrain_and_recommend_unseen(spark, awkward_dir, output_dir, settings)
        )
        == expected
    )
    modified_dir = write_tables(
        tmp_path / "in", ratings=read_rows(awkward_dir, "ratings")[:-1], movies=catalog
    )
    with pytest.raises(pytest.fail.Exception, match="trained again"):
        jobs.retrain_and_recommend_unseen(spark, modified_dir, output_dir, settings)


def test_model_from_mllib_matches_mllib_recommendations(spark):
    ratings = spark.range(600).selectExpr(
        "int(id % 30) AS user", "int(id % 47) AS item", "1 + id % 5 AS rating"
    )
    mllib_model = ALS(rank=4, maxIter=3, seed=1).fit(ratings)
    mllib_recs = mllib_model.recommendForAllUsers(3).selectExpr(
        "user", "inline(recommendations)"
    )
    recs = recommend.recommend_for_users(FactorModel.from_mllib(mllib_model), 3)
    assert np.array(rows(recs, "user_id", "predicted_rating")) == pytest.approx(
        np.array(rows(mllib_recs, "user", "rating")), abs=1e-5
    )


def test_regression_metrics_match_mllib_evaluator(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    predictions = inputs.model.predict(drop_incomplete_ratings(inputs.ratings))
    metrics = evaluation.regression_metrics(predictions).first()
    for name in ("rmse", "mae", "r2"):
        expected = RegressionEvaluator(labelCol="rating", metricName=name).evaluate(
            predictions
        )
        assert metrics[name] == pytest.approx(expected)


@pytest.mark.parametrize("settings", [{"rank": 0}, {"max_iter": 0}, {"reg_param": 0}])
def test_rejects_invalid_als_settings(settings):
    with pytest.raises(ValueError):
        AlsSettings(**settings)


def compute_score_lift(pairs: list[tuple], users: dict, movies: dict) -> float:
    """Return the mean predicted score of the given pairs minus the mean over all user-movie pairs."""
    global_mean = np.mean(list(users.values()), axis=0) @ np.mean(
        list(movies.values()), axis=0
    )
    return (
        np.mean([users[user_id] @ movies[movie_id] for user_id, movie_id in pairs])
        - global_mean
    )


def test_research_study_and_learning_curve_match_mllib(
    spark, medium_dir, split, mllib_fit, tmp_path
):
    recs = rows(
        recommender.research_study_job(spark, medium_dir, str(tmp_path)),
        "user_id",
        "movie_id",
    )
    mllib_rmses = [rmse(errors(subset, *mllib_fit)) for subset in split]
    assert read_results(spark, str(tmp_path))[
        "model_metrics"
    ].first().rmse == pytest.approx(mllib_rmses[1], rel=0.05)
    assert compute_score_lift(recs, *mllib_fit) >= 1
    curve = rows(
        accuracy.learning_curve(spark, medium_dir),
        "iteration",
        "train_rmse",
        "test_rmse",
    )
    assert (
        curve[-1] == pytest.approx((15, *mllib_rmses), rel=0.05)
        and curve[-1][1] < curve[0][1]
        and len(curve) == 15
    )


def test_retraining_matches_mllib(spark, medium_dir, split, tmp_path):
    ratings = [*split[0], *split[1]]
    mllib_factors = fit_mllib_factors(spark, ratings)
    recs = rows(
        jobs.retrain_and_recommend_unseen(spark, medium_dir, str(tmp_path)),
        "user_id",
        "movie_id",
    )
    reported_rmse = float(
        spark.read.csv(str(tmp_path / "training_metrics"), header=True).first().rmse
    )
    assert (
        reported_rmse == pytest.approx(rmse(errors(ratings, *mllib_factors)), rel=0.05)
        and compute_score_lift(recs, *mllib_factors) >= 1
    )


def test_temporal_holdout_matches_mllib(spark, medium_dir):
    sorted_ratings = sorted(
        (row for row in read_rows(medium_dir, "ratings") if None not in row),
        key=lambda row: row[3],
    )
    cutoff = sorted_ratings[-(-4 * len(sorted_ratings) // 5) - 1][3]
    train, test = (
        [row[:3] for row in sorted_ratings if (row[3] > cutoff) == is_test]
        for is_test in (False, True)
    )
    users, movies = fit_mllib_factors(spark, train)
    labels = np.array(
        [
            rating
            for user_id, movie_id, rating in test
            if user_id in users and movie_id in movies
        ]
    )
    residuals = errors(test, users, movies)
    report = accuracy.temporal_holdout_metrics(spark, medium_dir).first()
    assert report[:4] == (cutoff, len(train), len(test), len(labels))
    assert (report.rmse, report.mae) == pytest.approx(
        (rmse(residuals), np.abs(residuals).mean()), rel=0.05
    )
    assert report.r2 == pytest.approx(1 - report.rmse**2 / labels.var())
    assert report.baseline_rmse == pytest.approx(
        rmse(labels - np.mean([rating for _, _, rating in train]))
    )


def test_batch_job_is_correct_when_cluster_scales_down_after_training(
    spark, medium_dir, tmp_path, monkeypatch
):
    for table in ("rating_lines", "movie_lines", "user_lines"):
        write_delivered_files(medium_dir, table, tmp_path / "in")
    original_train_als = training.train_als
    with ExitStack() as stack:

        def train_and_scale_down(*args):
            model = original_train_als(*args)
            stack.enter_context(simulate_cluster(spark, 2))
            return model

        monkeypatch.setattr(training, "train_als", train_and_scale_down)
        report = recommender.batch_recommender_job(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).first()

    train, test = map(
        rows, random_split(drop_incomplete_ratings(read_ratings(spark, medium_dir)))
    )
    users, movies = collect_factors(
        FactorModel.load(spark, str(tmp_path / "out" / "model"))
    )
    mllib_residuals = errors(test, *fit_mllib_factors(spark, train))
    assert (report.train_ratings, report.test_ratings) == (len(train), len(test))
    assert report.rmse == pytest.approx(rmse(errors(test, users, movies)), abs=1e-4)
    assert (report.rmse, report.mae) == pytest.approx(
        (rmse(mllib_residuals), np.abs(mllib_residuals).mean()), rel=0.05
    )

    results = read_results(spark, str(tmp_path / "out"))
    catalog = dict(rows(results["movies"], "movie_id", "title"))
    movie_ids = sorted(movies)
    matrix = np.array([movies[movie_id] for movie_id in movie_ids])
    top_k = {
        user: np.argsort(-np.float32(matrix @ vector), kind="stable")[:10]
        for user, vector in users.items()
    }
    expected = [
        (user, movie_ids[i])
        for user, indices in top_k.items()
        for i in indices
        if movie_ids[i] in catalog
    ]
    assert rows(results["all_recommendations"], "user_id", "movie_id") == sorted(
        expected
    )
