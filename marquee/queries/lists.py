"""Queries over the stored recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.inputs import InputTables
from marquee.operators import cooccurrence, list_quality, lists, rating_stats, splits
from marquee.operators.lists import LIST_LENGTH, SAMPLE_USERS
from marquee.sql_terms import CATALOG, CO_RECOMMENDED, LIST_RANK, SPLIT


def sample_user_recommendations(
    spark: SparkSession, data_dir: str, user_ids: Sequence[int] = SAMPLE_USERS
) -> DataFrame:
    """Return the stored recommendations for the given users in the compact spot-check format.

    Reviewing the same few users after every run is a quick sanity check.
    """
    inputs = InputTables(spark, data_dir)
    return lists.format_spot_check_lists(inputs.stored_recs, inputs.catalog, user_ids)


SAMPLE_USER_RECOMMENDATIONS_SQL = f"""
SELECT user_id, {LIST_RANK} AS list_rank, movie_id,
       if(length(title) > 20, title[:20] || '...', title) AS short_title, primary_genre,
       least(round_even(predicted_rating::DOUBLE * 10, 0) / 10, 5) AS display_score,
       repeat('★', round_even(greatest(display_score, 0), 0)::INT) AS stars
FROM stored_recs JOIN {CATALOG} USING (movie_id)
WHERE user_id IN (1, 42, 100, 250, 500)"""


def user_top_recs(
    spark: SparkSession,
    data_dir: str,
    n: int = LIST_LENGTH,
    genres: Sequence[str] = (),
    user_ids: Sequence[int] = (),
) -> DataFrame:
    """Return each user's top ``n`` stored recommendations with title and genres.

    Optionally filter by user and primary genre. Filtering stored lists can leave fewer than ``n`` rows per user;
    ``recommend_unseen`` generates full-length filtered lists from the model.
    """
    inputs = InputTables(spark, data_dir)
    return lists.user_top_recs(
        lists.enrich_recs(inputs.stored_recs, inputs.catalog),
        user_ids or None,
        genres,
        n,
    )


USER_TOP_RECS_SQL = f"""
SELECT user_id, movie_id, title, primary_genre, genres, predicted_rating, {LIST_RANK} AS list_rank
FROM stored_recs JOIN {CATALOG} USING (movie_id)
QUALIFY list_rank <= 10"""


def recommendation_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's top ten recommendations by primary genre.

    Shows the genre diversity of each list. Movies removed from the catalog are excluded.
    """
    return list_quality.count_recs_by_genre(user_top_recs(spark, data_dir))


RECOMMENDATION_GENRE_MIX_SQL = f"""
SELECT user_id, primary_genre, count(*) AS num_movies FROM ({USER_TOP_RECS_SQL}) GROUP BY ALL"""


def co_recommended_movies(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the ``k`` movies most often co-recommended with each movie.

    Uses co-occurrence, so no model is required. Of the ``audience`` lists with the seed movie, ``co_count`` have both.
    """
    inputs = InputTables(spark, data_dir)
    return cooccurrence.find_co_recommended(inputs.stored_recs, inputs.catalog, k)


CO_RECOMMENDED_MOVIES_SQL = f"SELECT * FROM {CO_RECOMMENDED} WHERE list_rank <= 15"


def genre_coverage(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Compare recommendation and rating counts for the ``k`` most-recommended genres.

    A large gap indicates that a genre is over- or underrepresented in the recommendations.
    """
    inputs = InputTables(spark, data_dir)
    genre_stats = rating_stats.genre_stats(
        rating_stats.compute_movie_totals(inputs.ratings), inputs.catalog
    )
    return list_quality.genre_coverage(
        inputs.stored_recs, inputs.catalog, genre_stats, k
    )


GENRE_COVERAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY rec_count DESC, primary_genre)::INT AS list_rank, *
FROM (SELECT primary_genre, count(*) AS rec_count FROM stored_recs JOIN {CATALOG} USING (movie_id) GROUP BY 1)
JOIN (SELECT primary_genre, count(rating) AS act_count FROM ratings JOIN {CATALOG} USING (movie_id)
      GROUP BY 1) USING (primary_genre)
QUALIFY list_rank <= 12"""


def movie_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias by comparing each movie's share of recommendations with its share of ratings.

    An ``exposure_ratio`` above 1 means the movie is overexposed relative to its ratings; 0 means never recommended.
    """
    inputs = InputTables(spark, data_dir)
    movie_totals = rating_stats.compute_movie_totals(inputs.ratings)
    return list_quality.compute_movie_exposure(
        inputs.stored_recs, inputs.catalog, movie_totals
    )


MOVIE_EXPOSURE_SQL = """
SELECT *, rec_pct / nullif(rating_pct, 0) AS exposure_ratio
FROM (SELECT *, 100 * rec_count / nullif(sum(rec_count) OVER (), 0) AS rec_pct,
             100 * num_ratings / nullif(sum(num_ratings) OVER (), 0) AS rating_pct
      FROM (SELECT movie_id, title,
                   (SELECT count(*) FROM stored_recs s WHERE s.movie_id = m.movie_id) AS rec_count,
                   (SELECT count(rating) FROM ratings r WHERE r.movie_id = m.movie_id) AS num_ratings
            FROM movies m))"""


def already_rated_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored recommendations that each user has already rated.

    ``best_unseen_movie_id`` is the top-ranked unrated movie in the list, or null if the user has rated them all.
    """
    inputs = InputTables(spark, data_dir)
    return list_quality.summarize_already_rated(inputs.stored_recs, inputs.ratings)


ALREADY_RATED_RECOMMENDATIONS_SQL = """
SELECT user_id, count(*) AS num_listed, count(seen) AS num_rated,
       first(movie_id ORDER BY predicted_rating DESC, movie_id) FILTER (seen IS NULL) AS best_unseen_movie_id
FROM stored_recs
LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS seen FROM ratings) USING (user_id, movie_id)
GROUP BY user_id"""


def ranking_quality(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG at ``k`` for the stored recommendations on the test set.

    These capture top-k quality better than rating prediction error. Ratings of four or more count as relevant.
    """
    inputs = InputTables(spark, data_dir)
    _, test = splits.train_test_split(inputs.ratings)
    return list_quality.compute_ranking_metrics(inputs.stored_recs, test, k)


RANKING_QUALITY_SQL = f"""
WITH per_user AS (
    SELECT count(*) AS liked, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM (SELECT DISTINCT user_id, movie_id FROM {SPLIT} WHERE side = 'test' AND rating >= 4)
    LEFT JOIN (SELECT *, {LIST_RANK} AS place FROM stored_recs QUALIFY place <= 10) USING (user_id, movie_id)
    GROUP BY user_id)
SELECT count(*) AS num_users, avg(hits / 10) AS precision_at_10, avg(hits / liked) AS recall_at_10,
       avg((hits > 0)::INT) AS hit_rate,
       avg(gain / (SELECT sum(1 / log2(p + 1)) FROM range(1, 11) AS t (p) WHERE p <= liked)) AS ndcg_at_10
FROM per_user"""


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's intra-list diversity from the mean pairwise cosine similarity of the stored movie factors.

    A ``diversity`` near 0 means the movies are very similar. It is null with fewer than two nonzero vectors.
    """
    inputs = InputTables(spark, data_dir)
    return list_quality.compute_intra_list_diversity(
        inputs.stored_recs, inputs.table("movie_factors")
    )


RECOMMENDATION_DIVERSITY_SQL = """
WITH compared AS (
    SELECT user_id, movie_id, features::DOUBLE[] AS v FROM stored_recs JOIN movie_factors USING (movie_id)
    WHERE list_dot_product(v, v) > 0),
means AS (
    SELECT a.user_id, avg(list_cosine_similarity(a.v, b.v)) AS mean
    FROM compared a JOIN compared b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY a.user_id)
SELECT user_id, count(*) AS num_listed, count(v) AS num_compared, round(min(mean), 6) AS avg_similarity,
       round(1 - min(mean), 6) AS diversity
FROM stored_recs LEFT JOIN compared USING (user_id, movie_id) LEFT JOIN means USING (user_id)
GROUP BY user_id"""
