"""End-to-end jobs that profile the data, train, evaluate, recommend and write the results.

Results are written only after training succeeds, so a failed fit leaves the previous results in place.
"""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.jobs.dashboard import bundle_tables
from marquee.kernels.matching import FLOAT_DOT
from marquee.model import evaluation, recommend, training
from marquee.model.factors import FactorModel
from marquee.model.matrix import AlsSettings
from marquee.operators import (
    activity,
    cooccurrence,
    demographics,
    list_quality,
    rating_stats,
    splits,
)
from marquee.operators.catalog import (
    build_movie_catalog,
    get_movie_title_by_id,
    join_movie_details,
)
from marquee.operators.lists import LIST_LENGTH
from marquee.operators.merging import get_latest_lines
from marquee.plans.parallel import run_concurrently
from marquee.plans.workspace import materialize, resolve_output_folder
from marquee.sources import storage
from marquee.sources.delimited import (
    MOVIE_FORMAT,
    USER_FORMAT,
    LineFormat,
    read_delivered_lines,
    parse_lines,
    read_ratings,
)
from marquee.sources.results import read_results, write_results

STUDY_TOP_MOVIES = 15
STUDY_MOVIE_ID = 50


def batch_recommender_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Build the nine CSV tables of the result bundle from the three input files and return the model metrics.

    ``data_dir`` holds the rating, catalogue and profile files, or their landing tables. If one is missing,
    ``FileNotFoundError`` is raised before any work is done. Movies and users are deduplicated by ID, keeping the
    last line. All movies in the model are candidates; uncatalogued ones are dropped after top-N selection.
    """
    output_dir = resolve_output_folder(spark, output_dir, "bundle")
    loaders = (
        partial(
            splits.random_split,
            splits.drop_incomplete_ratings(read_ratings(spark, data_dir)),
            seed=settings.seed,
        ),
        partial(
            materialize,
            build_movie_catalog(
                _read_latest_records(spark, data_dir, MOVIE_FORMAT, "movie_id")
            ),
        ),
        partial(
            materialize, _read_latest_records(spark, data_dir, USER_FORMAT, "user_id")
        ),
    )
    (train, test), catalog, users = run_concurrently(loaders)
    ratings = train.unionByName(test)
    model, training_seconds = _timed_fit(train, settings, output_dir)
    summary = rating_stats.dataset_summary(ratings, catalog, users)
    metrics = evaluation.model_report(
        model, train, test, summary, settings, training_seconds
    )
    recs = materialize(recommend.recommend_for_users(model, n, score=FLOAT_DOT))
    write_results(
        {"model_metrics": metrics, **bundle_tables(ratings, catalog, users, recs)},
        output_dir,
    )
    return read_results(spark, output_dir, ["model_metrics"])["model_metrics"]


def research_study_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
    n: int = LIST_LENGTH,
    movie_id: int = STUDY_MOVIE_ID,
) -> DataFrame:
    """Run the full analysis of the stored ratings and return recommendations for every user in the model.

    Writes the result bundle plus CSV reports on dataset size, user activity, demographics, the train/test
    split, genre coverage, and the movies co-recommended with ``movie_id``.
    Uncatalogued movies are returned with null details and are excluded from the written output.
    """
    output_dir = resolve_output_folder(spark, output_dir, "study")
    inputs = InputTables(spark, data_dir)
    catalog, users = inputs.catalog, inputs.users
    ratings = splits.drop_incomplete_ratings(inputs.ratings)
    train, test = splits.train_test_split(ratings)
    model, training_seconds = _timed_fit(train, settings, output_dir)
    summary = rating_stats.dataset_summary(ratings, catalog, users)
    recs = materialize(recommend.recommend_for_users(model, n, score=FLOAT_DOT))
    bundle = bundle_tables(ratings, catalog, users, recs, STUDY_TOP_MOVIES)
    reports = {
        "model_metrics": evaluation.model_report(
            model, train, test, summary, settings, training_seconds
        ),
        "dataset_summary": rating_stats.add_model_size(summary, settings.rank),
        "user_activity_summary": activity.user_activity_summary(bundle["user_stats"]),
        "activity_histogram": activity.activity_histogram(bundle["user_stats"]),
        "age_histogram": demographics.age_histogram(users),
        "gender_split": demographics.gender_split(users),
        "top_occupations": demographics.top_occupations(users),
        "split_summary": splits.split_summary(splits.assign_hash_split(ratings)),
        "genre_coverage": list_quality.genre_coverage(
            recs, catalog, bundle["genre_stats"]
        ),
        "studied_movie": get_movie_title_by_id(catalog, movie_id),
        "recommended_with_studied_movie": cooccurrence.find_co_recommended_for_movie(
            recs, catalog, movie_id
        ),
    }
    write_results({**reports, **bundle}, output_dir)
    detail_cols = ["title", "primary_genre", "genres"]
    enriched_recs = join_movie_details(recs, catalog, *detail_cols, how="left")
    return enriched_recs.select(
        "user_id", "list_rank", "movie_id", *detail_cols, "predicted_rating"
    )


def _read_latest_records(
    spark: SparkSession, data_dir: str, line_format: LineFormat, key: str
) -> DataFrame:
    records = parse_lines(
        read_delivered_lines(spark, data_dir, line_format), line_format
    )
    return get_latest_lines(records, key).select(*line_format.columns)


def _timed_fit(
    train: DataFrame, settings: AlsSettings, output_dir: str
) -> tuple[FactorModel, float]:
    """Train an ALS model, save it under ``model``, and return it with the elapsed time in seconds."""
    start_time = time.perf_counter()
    model = training.train_als(train, settings, storage.join(output_dir, "model"))
    return model, time.perf_counter() - start_time
