"""Queries for user recommendations, movie audiences, and user and movie similarity."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.inputs import InputTables
from marquee.kernels.matching import FLOAT_DOT
from marquee.model import approximate, recommend, segments, training
from marquee.model.matrix import AlsSettings
from marquee.operators import cooccurrence, rating_stats, splits
from marquee.operators.lists import LIST_LENGTH
from marquee.sql_terms import LIST_RANK, SCORES, SPLIT

_SIMILARITY_RANK = """
row_number() OVER (PARTITION BY source_movie_id ORDER BY similarity_score DESC, similar_movie_id)::INT"""


def recommend_unseen(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    genres: Sequence[str] = (),
    user_ids: Sequence[int] = (),
) -> DataFrame:
    """Recommend the top ``n`` unrated catalog movies from the stored model, for all users or only ``user_ids``.

    Rated movies are excluded before the top-n cutoff, so highly active users still get full lists.
    """
    inputs = InputTables(spark, data_dir)
    user_filter = col("user_id").isin(list(user_ids)) if user_ids else lit(True)
    model = replace(
        inputs.model, user_factors=inputs.model.user_factors.filter(user_filter)
    )
    return recommend.recommend_unseen(
        model, inputs.ratings.filter(user_filter), inputs.catalog, n, genres
    )


RECOMMEND_UNSEEN_SQL = f"""
SELECT user_id, {LIST_RANK} AS list_rank, movie_id, title, predicted_rating
FROM {SCORES} JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY list_rank <= 10"""


def approx_recommendations(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Approximate each user's top ``n`` movies by scoring only a candidate subset of the catalog.

    Use this when scoring every user-movie pair is too expensive. Recall against the exact results is about 96%.
    """
    return approximate.approx_recommendations(InputTables(spark, data_dir).model, n)


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the most-rated movies to users missing from the stored model, excluding movies they have rated.

    Popularity is the fallback until a user gets a factor vector, for example from ``fold_in_new_users``.
    """
    inputs = InputTables(spark, data_dir)
    cold_start_users = inputs.users.join(
        inputs.model.user_factors, "user_id", "left_anti"
    )
    movie_totals = rating_stats.compute_movie_totals(inputs.ratings)
    return recommend.recommend_popular(
        cold_start_users, inputs.ratings, movie_totals, inputs.catalog, n
    )


COLD_START_RECOMMENDATIONS_SQL = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY num_ratings DESC, movie_id)::INT AS list_rank,
       movie_id, title, num_ratings
FROM (SELECT *
      FROM (SELECT user_id FROM users ANTI JOIN user_factors USING (user_id)),
           (SELECT movie_id, title, count(rating) AS num_ratings
            FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY ALL))
ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY list_rank <= 10"""


def implicit_feedback_recommendations(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Recommend the unseen movies each user is most likely to watch, using implicit-feedback ALS.

    The model treats the ratings in the training set as interactions. ``score`` is a ranking score, not a predicted
    rating.
    """
    train, _ = splits.train_test_split(
        InputTables(spark, data_dir).ratings.filter("rating > 0")
    )
    model = training.train_als(train, replace(settings, implicit=True))
    recs = recommend.recommend_for_users(model, n, seen=train, score=FLOAT_DOT)
    return recs.withColumnRenamed("predicted_rating", "score")


def fold_in_new_users(
    spark: SparkSession, data_dir: str, reg_param: float = AlsSettings.reg_param
) -> DataFrame:
    """Compute factors for users missing from the stored model without retraining, one row per user and dimension.

    Movie factors are held fixed, so the new vectors can be served immediately alongside the stored ones.
    """
    inputs = InputTables(spark, data_dir)
    user_factors = training.fold_in_users(inputs.ratings, inputs.model, reg_param)
    components = user_factors.selectExpr("*", "posexplode(features) AS (place, weight)")
    return components.selectExpr("user_id", "place + 1 AS dim", "weight", "num_ratings")


def movie_audiences(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` users for each catalog movie, ranked by the stored model's predicted rating.

    Use this for audience targeting. Users who have already rated the movie are not excluded.
    """
    inputs = InputTables(spark, data_dir)
    return recommend.recommend_for_items(inputs.model, inputs.catalog, n)


MOVIE_AUDIENCES_SQL = f"""
SELECT movie_id AS source_movie_id, title AS source_title,
       row_number() OVER (PARTITION BY movie_id ORDER BY predicted_rating DESC, user_id)::INT AS list_rank,
       user_id, predicted_rating
FROM {SCORES} JOIN movies USING (movie_id)
QUALIFY list_rank <= 10"""


def similar_movies_by_factors(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity of the stored factors.

    This also works for movies with no raters in common. Movies with a zero vector have no neighbours.
    """
    return recommend.similar_items(
        InputTables(spark, data_dir).table("movie_factors"), k
    )


SIMILAR_MOVIES_BY_FACTORS_SQL = f"""
WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM movie_factors WHERE norm > 0)
SELECT source_movie_id, {_SIMILARITY_RANK} AS list_rank, similar_movie_id, similarity_score
FROM (SELECT a.movie_id AS source_movie_id, b.movie_id AS similar_movie_id,
             round(list_dot_product(a.v, b.v) / (a.norm * b.norm), 6) AS similarity_score
      FROM vectors a JOIN vectors b ON a.movie_id != b.movie_id)
QUALIFY list_rank <= 10"""


def similar_movies_by_ratings(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity of ratings (item-item collaborative filtering).

    No model is required. A high score with few ``co_raters`` is weak evidence.
    """
    return cooccurrence.find_similar_by_ratings(InputTables(spark, data_dir).ratings, k)


SIMILAR_MOVIES_BY_RATINGS_SQL = f"""
WITH entries AS (
    SELECT *, sqrt(sum(v * v) OVER (PARTITION BY movie_id)) AS norm
    FROM (SELECT user_id, movie_id, avg(rating) AS v FROM {SPLIT} GROUP BY ALL)
    QUALIFY norm > 0)
SELECT source_movie_id, {_SIMILARITY_RANK} AS list_rank, similar_movie_id, co_raters, similarity_score
FROM (SELECT a.movie_id AS source_movie_id, b.movie_id AS similar_movie_id, count(*) AS co_raters,
             round(sum(a.v * b.v) / (min(a.norm) * min(b.norm)), 6) AS similarity_score
      FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
      GROUP BY a.movie_id, b.movie_id)
QUALIFY list_rank <= 10"""


def recommend_by_movie_neighbours(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH, k: int = 10
) -> DataFrame:
    """Recommend unrated movies that are similar to the ones each user has rated.

    No model is required. ``because_movie_id`` is the rated movie that contributes most to the score, which lets the
    page explain the recommendation.
    """
    return cooccurrence.recommend_by_neighbours(
        InputTables(spark, data_dir).ratings, n, k
    )


RECOMMEND_BY_MOVIE_NEIGHBOURS_SQL = f"""
WITH entries AS MATERIALIZED (
    SELECT *, sqrt(sum(v * v) OVER (PARTITION BY movie_id)) AS norm
    FROM (SELECT user_id, movie_id, avg(rating) AS v FROM {SPLIT} GROUP BY ALL)),
neighbours AS (
    SELECT a.movie_id AS source, b.movie_id, sum(a.v * b.v) / (min(a.norm) * min(b.norm)) AS cosine
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    WHERE a.norm > 0 AND b.norm > 0 GROUP BY a.movie_id, b.movie_id HAVING round(cosine, 6) > 0
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY round(cosine, 6) DESC, b.movie_id) <= 10),
candidates AS (
    SELECT user_id, n.movie_id, round(sum(v * cosine), 6) AS score, count(*) AS num_sources,
           first(source ORDER BY round(v * cosine, 6) DESC, source) AS because_movie_id
    FROM entries e JOIN neighbours n ON e.movie_id = n.source GROUP BY user_id, n.movie_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS list_rank,
       movie_id, score, num_sources, because_movie_id
FROM candidates ANTI JOIN entries USING (user_id, movie_id)
QUALIFY list_rank <= 10"""


def approx_similar_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours without an all-pairs comparison.

    About 90% of the results are true nearest neighbours, and every score is the exact cosine similarity.
    """
    return approximate.approx_similar_users(
        InputTables(spark, data_dir).table("user_factors"), k
    )


def taste_segments(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Cluster users into ``k`` segments by their stored factors.

    Segment ids are arbitrary. A small ``distance`` indicates a user who is representative of the segment.
    """
    return segments.cluster_users(InputTables(spark, data_dir).table("user_factors"), k)
