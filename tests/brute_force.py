"""Brute-force reference implementations of the library's computations, written without Spark."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from marquee.schemas import GENRES
from tests.samples import read_rows


def bucket(user_id: int, movie_id: int) -> int:
    return (
        int(hashlib.md5(f"42:{user_id}:{movie_id}".encode()).hexdigest()[:8], 16) % 100
    )


def read_complete_ratings(data_dir: str) -> list[tuple]:
    return [row[:3] for row in read_rows(data_dir, "ratings") if None not in row[:3]]


def read_train_test_split(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    rows = read_complete_ratings(data_dir)
    return [row for row in rows if bucket(*row[:2]) < 80], [
        row for row in rows if bucket(*row[:2]) >= 80
    ]


def vectors(data_dir: str, table_name: str) -> dict[int, np.ndarray]:
    return {
        key: np.array(features) for key, features in read_rows(data_dir, table_name)
    }


def least_squares(
    rows: list[tuple], fixed_factors: dict, reg_param: float = 0.1
) -> dict[int, np.ndarray]:
    """Solve regularized least squares separately for each ``id`` in ``(id, other_id, rating)`` rows."""
    entries_by_id = defaultdict(list)
    for key, other_id, rating in rows:
        entries_by_id[key].append((fixed_factors[other_id], rating))
    solved_factors = {}
    for key, entries in entries_by_id.items():
        design_matrix, ratings = map(np.array, zip(*entries))
        penalty = reg_param * len(entries) * np.eye(design_matrix.shape[1])
        solved_factors[key] = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty, design_matrix.T @ ratings
        )
    return solved_factors


def swap_user_and_movie(rows: list[tuple]) -> list[tuple]:
    return [(movie_id, user_id, rating) for user_id, movie_id, rating in rows]


def errors(rows: list[tuple], user_factors: dict, movie_factors: dict) -> np.ndarray:
    """Return prediction minus rating for each row that has both user and movie factors."""
    return np.array(
        [
            user_factors[u] @ movie_factors[m] - rating
            for u, m, rating in rows
            if u in user_factors and m in movie_factors
        ]
    )


def rmse(residuals: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(residuals))))


def parse_integer(text: str | None, max_digits: int = 18) -> int | None:
    return (
        int(text) if text and re.fullmatch(f"-?[0-9]{{1,{max_digits}}}", text) else None
    )


def rating_fields(line: str) -> tuple:
    user_id, movie_id, rating, rated_at = (line.split("\t") + [""] * 4)[:4]
    parsed_rating = (
        float(np.float32(rating))
        if re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", rating)
        else None
    )
    return (
        parse_integer(user_id),
        parse_integer(movie_id),
        parsed_rating,
        parse_integer(rated_at),
    )


def user_fields(line: str) -> tuple:
    user_id, age, *text_fields = (line.split("|") + [""] * 5)[:5]
    return (
        parse_integer(user_id),
        parse_integer(age, 9),
        *(text or None for text in text_fields),
    )


def movie_fields(line: str) -> tuple:
    """Parse a movie line by splitting on every pipe, then rejoining the parts of each quoted field."""
    parts, fields = line.split("|"), []
    while parts:
        num_consumed, field = 1, parts[0]
        if field.startswith('"'):
            quote_counts = np.cumsum([part.count('"') for part in parts])
            field_end = next(
                (i + 1 for i, count in enumerate(quote_counts) if count % 2 == 0), 0
            )
            quoted_field = "|".join(parts[:field_end])
            if quoted_field.endswith('"') and '"' not in quoted_field[1:-1].replace(
                '""', ""
            ):
                num_consumed = field_end
                field = quoted_field[1:-1].replace('""', '"')
        fields.append(field or None)
        del parts[:num_consumed]
    fields += [None] * 24
    return (
        parse_integer(fields[0]),
        *fields[1:5],
        *(parse_integer(flag, 9) for flag in fields[5:24]),
    )


def catalog_fields(line: str) -> tuple:
    fields = movie_fields(line)
    genres = [name for name, flag in zip(GENRES, fields[6:]) if flag == 1] or [
        "Unknown"
    ]
    year_match = re.search("[0-9]{4}", fields[2] or "")
    return (
        fields[0],
        fields[1],
        "|".join(genres),
        genres[0],
        year_match.group() if year_match else "Unknown",
    )
