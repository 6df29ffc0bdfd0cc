"""Shared SQL fragments for the ``*_SQL`` reference queries.

Every query whose result can be specified exactly has a reference implementation in DuckDB SQL, which reads
the input tables by name. The library never runs these; the tests compare each query against its reference.
"""

from marquee.schemas import GENRE_FLAGS, GENRES

INTEGER_PATTERN = "-?[0-9]{1,18}"
SMALL_INTEGER_PATTERN = "-?[0-9]{1,9}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?"

_GENRE_NAMES = ", ".join(
    f"CASE WHEN {flag} = 1 THEN '{name}' END" for flag, name in zip(GENRE_FLAGS, GENRES)
)

CATALOG = f"""(
    SELECT movie_id, title,
           coalesce(nullif(concat_ws('|', {_GENRE_NAMES}), ''), 'Unknown') AS genres,
           split_part(genres, '|', 1) AS primary_genre,
           coalesce(nullif(regexp_extract(release_date, '[0-9]{{4}}'), ''), 'Unknown') AS "year"
    FROM movies)"""

# Ratings with a non-null user, movie and value, plus the user-movie hash and the train/test assignment.
SPLIT = """(
    SELECT user_id, movie_id, rating, md5(concat('42:', user_id, ':', movie_id)) AS digest,
           CASE WHEN ('0x' || digest[:8])::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS side
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)"""

# The predicted rating: the dot product of user factors u and movie factors m.
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

# Every rating with the stored model's prediction, which is null for an unknown user or movie.
PREDICTIONS = f"""(
    SELECT r.*, {DOT_PRODUCT} AS prediction
    FROM ratings r LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))"""

SCORES = f"(SELECT user_id, movie_id, {DOT_PRODUCT} AS predicted_rating FROM user_factors u, movie_factors m)"

LIST_RANK = "row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id)::INT"

RECOMMEND_REQUESTS = """(
    SELECT DISTINCT request_id, user_id, least(greatest(coalesce(top_n, 10), 3), 15) AS top_n, genre_filter
    FROM page_requests WHERE page = 'recommend')"""

MATCHES_GENRE_FILTER = (
    "(coalesce(len(genre_filter), 0) = 0 OR list_contains(genre_filter, primary_genre))"
)

AGE_BANDS = """(
    VALUES (1, '<18', 0, 18), (2, '18-24', 18, 25), (3, '25-34', 25, 35),
           (4, '35-44', 35, 45), (5, '45-54', 45, 55), (6, '55+', 55, 100)
) AS bands (band, age_group, low, high)"""

NOT_BLANK = r"NOT regexp_full_match(line_text, '[ \t]*')"


def number(field: str, pattern: str, sql_type: str) -> str:
    """Build SQL that casts ``field`` to ``sql_type`` if it fully matches ``pattern``, and is null otherwise."""
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {sql_type}) END"


# Every rating line with its parsed fields and its data quality classification.
RATING_LINES = f"""(
    SELECT line_id, file_name,
           {number("f[1]", INTEGER_PATTERN, "BIGINT")} AS user_id,
           {number("f[2]", INTEGER_PATTERN, "BIGINT")} AS movie_id,
           {number("f[3]", DECIMAL_PATTERN, "FLOAT")} AS rating,
           {number("f[4]", INTEGER_PATTERN, "BIGINT")} AS rated_at,
           CASE WHEN NOT ({NOT_BLANK}) THEN 'blank'
                WHEN len(f) != 4 THEN 'bad_shape'
                WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL
                    THEN 'bad_value'
                WHEN try_cast(f[3] AS DOUBLE) NOT BETWEEN 1 AND 5 THEN 'off_scale'
                ELSE 'good' END AS line_class
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM rating_lines))"""

# Every non-blank user profile line with its parsed fields.
USER_LINES = f"""(
    SELECT line_id, len(f) AS num_fields,
           {number("f[1]", INTEGER_PATTERN, "BIGINT")} AS user_id,
           {number("f[2]", SMALL_INTEGER_PATTERN, "INT")} AS age,
           nullif(f[3], '') AS gender, nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip
    FROM (SELECT *, string_split(line_text, '|') AS f FROM user_lines WHERE {NOT_BLANK}))"""

# Every pair of catalog movies that co-occur in a stored recommendation list, ranked per seed movie.
CO_RECOMMENDED = f"""(
    WITH entries AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
        FROM stored_recs JOIN {CATALOG} USING (movie_id))
    SELECT s.movie_id AS seed_movie_id, s.title AS seed_title, s.audience,
           row_number() OVER (PARTITION BY s.movie_id ORDER BY count(*) DESC, o.movie_id)::INT AS list_rank,
           o.movie_id, o.title, o.primary_genre, count(*) AS co_count, avg(o.predicted_rating) AS avg_pred
    FROM entries s JOIN entries o ON s.user_id = o.user_id AND s.movie_id != o.movie_id
    GROUP BY s.movie_id, s.title, s.audience, o.movie_id, o.title, o.primary_genre)"""


def build_histogram_sql(values_sql: str, num_bins: int) -> str:
    """Build SQL for an equal-width histogram of column ``v`` of the query ``values_sql``."""
    return f"""(
    WITH points AS ({values_sql}),
         extent AS (SELECT min(v)::BIGINT AS low, max(v)::BIGINT - min(v) AS span FROM points)
    SELECT bin::INT AS bin, low + span * (bin - 1) / {num_bins} AS lo, low + span * bin / {num_bins} AS hi,
           (SELECT count(*) FROM points
            WHERE (v - low) * {num_bins} >= span * (bin - 1)
              AND ((v - low) * {num_bins} < span * bin OR bin = {num_bins} OR span = 0)) AS num_users
    FROM extent, range(1, {num_bins + 1}) AS bins (bin)
    WHERE span > 0 OR (span = 0 AND bin = 1))"""
