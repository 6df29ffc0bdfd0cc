"""Jobs that prepare dashboard data without training a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from marquee.inputs import InputTables
from marquee.model import evaluation
from marquee.model.matrix import AlsSettings
from marquee.operators import activity, demographics, lists, rating_stats, splits
from marquee.operators.catalog import count_movies_by_genre
from marquee.plans.parallel import run_concurrently
from marquee.plans.ranking import add_global_row_number, top_k_rows
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import checkpoint, resolve_output_folder
from marquee.sources.results import read_results, write_results
from marquee.sources.tables import write_tables
from marquee.sql_terms import AGE_BANDS, CATALOG, DOT_PRODUCT, SPLIT

# Display limits for the exploration page.
PAGE_GENRES = 15
PAGE_MOVIES = 10
PAGE_OCCUPATIONS = 12
PAGE_ACTIVITY_BINS = 50


def bundle_tables(
    ratings: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
    recs: DataFrame,
    num_top_movies: int = PAGE_MOVIES,
) -> dict[str, DataFrame]:
    """Build all result bundle tables except the model metrics."""
    movie_totals = checkpoint(rating_stats.compute_movie_totals(ratings))
    enriched_recs = lists.enrich_recs(recs, catalog)
    return {
        "all_recommendations": lists.sort_for_export(enriched_recs),
        "sample_recommendations": lists.sort_for_export(
            lists.filter_recs_by_users(enriched_recs)
        ),
        "top_movies": rating_stats.top_movies(movie_totals, catalog, num_top_movies),
        "genre_stats": rating_stats.genre_stats(movie_totals, catalog),
        "rating_distribution": rating_stats.rating_distribution(ratings).orderBy(
            "rating"
        ),
        "user_stats": activity.user_stats(ratings),
        "movies": catalog,
        "users": users,
    }


def publish_result_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's CSV tables from stored recommendations and read back their row counts and headers."""
    output_dir = resolve_output_folder(spark, output_dir, "bundle")
    inputs = InputTables(spark, data_dir)
    tables = bundle_tables(
        inputs.ratings, inputs.catalog, inputs.users, inputs.stored_recs
    )
    write_results(tables, output_dir)
    table_summaries = (
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS num_rows",
            f"'{','.join(df.columns)}' AS header",
        )
        for name, df in read_results(spark, output_dir, required=tables).items()
    )
    return union_by_name(*table_summaries)


def model_run_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Evaluate the stored model on the test set and write the run report as ``model_metrics``.

    ``settings`` holds the hyperparameters the model was trained with. Training time is unavailable.
    """
    output_dir = resolve_output_folder(spark, output_dir, "bundle")
    inputs = InputTables(spark, data_dir)
    train, test = splits.train_test_split(inputs.ratings)
    summary = rating_stats.dataset_summary(
        inputs.ratings, inputs.table("movies"), inputs.users
    )
    metrics = evaluation.model_report(inputs.model, train, test, summary, settings)
    write_results({"model_metrics": metrics}, output_dir)
    return read_results(spark, output_dir, ["model_metrics"])["model_metrics"]


def refresh_exploration_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration page's panels, summary statistics and activity histogram."""
    output_dir = resolve_output_folder(spark, output_dir, "exploration")
    inputs = InputTables(spark, data_dir)
    distribution = rating_stats.rating_distribution(
        inputs.ratings.filter("rating IS NOT NULL")
    )
    rating_counts, movie_totals = run_concurrently(
        [
            lambda: add_global_row_number(distribution, ["rating"], "place"),
            lambda: checkpoint(rating_stats.compute_movie_totals(inputs.ratings)),
        ],
    )
    page_tables = {
        "exploration_panels": _build_panels(
            rating_counts, movie_totals, inputs.catalog, inputs.users
        ),
        "rating_summary": rating_stats.rating_summary(rating_counts),
        "activity_histogram": activity.activity_histogram(
            activity.user_stats(inputs.ratings), PAGE_ACTIVITY_BINS
        ),
    }
    return write_tables(page_tables, output_dir)["exploration_panels"]


def _build_panels(
    rating_counts: DataFrame,
    movie_totals: DataFrame,
    catalog: DataFrame,
    users: DataFrame,
) -> DataFrame:
    genres = rating_stats.get_top_genres(
        rating_stats.genre_stats(movie_totals, catalog), PAGE_GENRES
    )
    movies = rating_stats.top_movies(movie_totals, catalog, PAGE_MOVIES)
    sort_order = [desc("num_movies"), "primary_genre"]
    genre_counts = top_k_rows(
        count_movies_by_genre(catalog), sort_order, rating_stats.NUM_PRIMARY_GENRES
    )
    occupations = demographics.top_occupations(users, PAGE_OCCUPATIONS)
    panels = union_by_name(
        _build_panel("rating", rating_counts, "place", "NULL", "count", mean="rating"),
        _build_panel(
            "genre",
            genres,
            "list_rank",
            "primary_genre",
            "total_ratings",
            mean="avg_rating",
        ),
        _build_panel(
            "movie", movies, "list_rank", "title", "num_ratings", mean="avg_rating"
        ),
        _build_panel(
            "catalog", genre_counts, "list_rank", "primary_genre", "num_movies"
        ),
        _build_panel("occupation", occupations, "list_rank", "occupation", "num_users"),
        _build_panel(
            "age",
            demographics.count_users_by_age_group(users),
            "band",
            "age_group",
            "num_users",
        ),
    )
    return panels.filter("n > 0 OR panel = 'age'")


def _build_panel(
    name: str, df: DataFrame, place: str, label: str, n: str, mean: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS panel",
        f"int({place}) AS place",
        f"string({label}) AS label",
        f"{n} AS n",
        f"double({mean}) AS avg_rating",
    )


PUBLISH_RESULT_BUNDLE_SQL = f"""
WITH entries AS (SELECT * FROM stored_recs SEMI JOIN movies USING (movie_id)),
     rated AS (SELECT * FROM {CATALOG} SEMI JOIN ratings USING (movie_id))
SELECT 'all_recommendations' AS table_name, count(*) AS num_rows,
       'user_id,movie_id,title,primary_genre,genres,predicted_rating' AS header FROM entries
UNION ALL
SELECT 'sample_recommendations', count(*), 'user_id,movie_id,title,primary_genre,genres,predicted_rating'
FROM entries WHERE user_id IN (1, 42, 100, 250, 500)
UNION ALL
SELECT 'top_movies', least(count(*), 10), 'title,primary_genre,num_ratings,avg_rating,std_rating' FROM rated
UNION ALL
SELECT 'genre_stats', count(DISTINCT primary_genre), 'primary_genre,total_ratings,avg_rating,num_movies'
FROM rated
UNION ALL SELECT 'rating_distribution', count(*), 'rating,count' FROM (SELECT DISTINCT rating FROM ratings)
UNION ALL SELECT 'user_stats', count(DISTINCT user_id), 'user_id,num_ratings,avg_rating' FROM ratings
UNION ALL SELECT 'movies', count(*), 'movie_id,title,genres,primary_genre,year' FROM movies
UNION ALL SELECT 'users', count(*), 'user_id,age,gender,occupation,zip' FROM users"""

MODEL_RUN_REPORT_SQL = f"""
SELECT round_even(sqrt(avg(miss * miss)), 4) AS rmse, round_even(avg(abs(miss)), 4) AS mae,
       round_even(1 - avg(miss * miss) / nullif(var_pop(rating), 0), 4) AS r2,
       (SELECT count(*) FROM users) AS num_users, (SELECT count(*) FROM movies) AS num_movies,
       (SELECT count(*) FROM ratings) AS num_ratings,
       (SELECT count(*) FROM {SPLIT} WHERE side = 'train') AS train_ratings,
       (SELECT count(*) FROM {SPLIT} WHERE side = 'test') AS test_ratings,
       20 AS rank, 15 AS max_iter, 0.1::DOUBLE AS reg_param, NULL::DOUBLE AS training_time_sec
FROM (SELECT rating, {DOT_PRODUCT} - rating AS miss
      FROM {SPLIT} JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
      WHERE side = 'test')"""

REFRESH_EXPLORATION_PAGE_SQL = f"""
WITH rated AS (SELECT * FROM ratings JOIN {CATALOG} USING (movie_id) WHERE rating IS NOT NULL)
SELECT 'rating' AS panel, row_number() OVER (ORDER BY rating)::INT AS place, NULL::VARCHAR AS label,
       count(*) AS n, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
UNION ALL
SELECT 'genre', row_number() OVER (ORDER BY count(*) DESC, primary_genre)::INT AS place, primary_genre,
       count(*), avg(rating)
FROM rated GROUP BY primary_genre QUALIFY place <= 15
UNION ALL
SELECT 'movie', row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, title,
       count(*), avg(rating)
FROM rated GROUP BY movie_id, title QUALIFY place <= 10
UNION ALL
SELECT 'catalog', row_number() OVER (ORDER BY count(*) DESC, primary_genre)::INT, primary_genre,
       count(*), NULL
FROM {CATALOG} GROUP BY primary_genre
UNION ALL
SELECT 'occupation', row_number() OVER (ORDER BY count(*) DESC, occupation)::INT AS place, occupation,
       count(*), NULL
FROM users WHERE occupation IS NOT NULL GROUP BY occupation QUALIFY place <= 12
UNION ALL
SELECT 'age', band, age_group, (SELECT count(*) FROM users WHERE age > low AND age <= high), NULL
FROM {AGE_BANDS}"""
