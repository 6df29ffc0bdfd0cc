"""The data model: genre names, the rating scale and input table schemas."""

# Catalog genres in flag column order. A movie's first genre is its primary genre.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Childrens",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
GENRE_FLAGS = tuple("g_" + genre.lower().replace("-", "_") for genre in GENRES)

# Labels for unknown values and grand total rows.
UNKNOWN = "Unknown"
ALL = "All"

MAX_STARS = 5

# Composite key for rating matrix entries and recommendations.
USER_MOVIE_KEY = ["user_id", "movie_id"]

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating float, rated_at bigint"
MOVIES_SCHEMA = (
    "movie_id bigint, title string, release_date string, video_release string, url string, g_unknown int, "
    + ", ".join(f"{flag} int" for flag in GENRE_FLAGS)
)
USERS_SCHEMA = "user_id bigint, age int, gender string, occupation string, zip string"

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "movie_lines": "line_id bigint, file_name string, line_bytes binary",
    "user_lines": "line_id bigint, file_name string, line_text string",
    "archives": "archive_id bigint, file_name string, zip_bytes binary",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "stored_recs": "user_id bigint, movie_id bigint, predicted_rating float",
    "page_requests": (
        "request_id bigint, requested_at timestamp, page string, user_id bigint, top_n int, "
        "genre_filter array<string>, title string"
    ),
}


def parse_column_types(schema: str) -> dict[str, str]:
    """Map each column name of a flat DDL schema to its type, in order."""
    return dict(column.split() for column in schema.split(","))
