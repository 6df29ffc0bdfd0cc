"""Small input tables. Every title, profile, broken line and damaged archive here is made up for the tests."""

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marquee.schemas import GENRES, TABLE_SCHEMAS, parse_column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}

BIG_ID = 2**53 + 1
GUEST_USER_ID = 7
SECONDS_PER_DAY = 86_400
USER_IDS = [*range(1, 25), 42, 100, -3, BIG_ID, BIG_ID + 1]
MOVIE_IDS = [*range(1, 36), 50, -1, 2**33, BIG_ID]
EDGE_CASE_TITLES = [
    None,
    "",
    "NA",
    "Twin",
    "Twin",
    "twin",
    " Twin ",
    'Comma, "Quote" | Pipe',
    "Back\\slash\\",
    "Two\nLines",
    "Return\r\nand\rback",
    "#Hash",
    "Exactly twenty chars",
    "Twenty-one characters",
    "🎬" * 21,
    "ﬁn de siècle",
]


def write_file(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of ``table``."""
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in parse_column_types(TABLE_SCHEMAS[table]).items()
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields))), path
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write input tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read the rows of an input table without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    ]


def write_delivered_files(data_dir: str, landing_table: str, target: Path) -> None:
    """Recreate the source files of a landing table under ``target``."""
    for _, file_name, line in sorted(read_rows(data_dir, landing_table)):
        path = target / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("ab") as file:
            file.write((line if isinstance(line, bytes) else line.encode()) + b"\n")


def movie(
    movie_id: int, title: str | None, *genres: str, date: str | None = "01-Jan-1995"
) -> tuple:
    """Build a row of the raw movie catalog."""
    return (
        movie_id,
        title,
        date,
        None,
        None,
        0,
        *(int(genre in genres) for genre in GENRES),
    )


def make_zip(
    entries: Sequence[tuple[str, bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive from ``entries``, allowing duplicate names. Fixed timestamps keep it deterministic."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.simplefilter("ignore")
        for name, content in entries:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate all input tables with schema-valid edge cases that could break a job."""
    rng = random.Random(seed)
    ratings = _make_ratings(rng)
    return {
        "ratings": ratings,
        "movies": _make_movies(rng),
        "users": _make_users(rng),
        "user_factors": _make_factors(rng, [*USER_IDS[3:], 900]),
        "movie_factors": _make_factors(rng, [*MOVIE_IDS[2:], 900]),
        "stored_recs": _make_stored_recs(rng),
        "page_requests": _make_page_requests(rng),
        "rating_lines": _make_landing_rows(_make_rating_lines(rng, ratings), "u.data"),
        "user_lines": _make_landing_rows(USER_LINES, "u.user"),
        "movie_lines": _make_landing_rows(MOVIE_LINES, "u.item"),
        "archives": _make_archives(),
    }


MALFORMED_RATING_LINES = [
    "",
    " \t ",
    "user\tmovie\trating\ttime",
    "1,2,3,4",
    "1\t2",
    "1\t2\t3\t",
    "1\t2\t3\t4\textra",
    " 1\t2\t3\t4",
    "+1\t2\t3\t4",
    "1\t2.0\t3\t4",
    "1\t2\t1e0\t4",
    "1\t2\tNaN\t4",
    "1\t2\t3.\t4",
    "1\t2\t.5\t4",
    "١\t2\t3\t4",
    "1\t2\t3\t4\u2028",
    "1234567890123456789\t2\t3\t4",
    "1\t2\t0000000000000000003\t4",
    "1\t2\t0.99\t4",
    "1\t2\t5.00000001\t4",
    "1\t2\t-3\t4",
]
USER_LINES = [
    "1|30|F|baker|01002",
    "1|31|F|baker|01002",
    "2||||",
    "003|old|m | Night Porter |K1A0B",
    "777|1234567890|X|café owner|",
    '-778|-1|"M"|a\\b|0',
    "id|age|gender|occupation|zip",
    "4|20|M|clerk",
    "5|20|M|clerk|1|extra",
    "\t",
]
MOVIE_LINES = [
    b"1|Caf\xe9 (1999)|01-Jan-1999||url|0|1|0|0|0|1" + b"|0" * 13,
    b'2|"Pipe | and ""quotes"""|n/a|||1' + b"|0" * 17 + b"|01",
    b'3|Bare "quoted" word\\|1987|||0|x|2||1' + b"|0" * 14 + b"|extra",
    b'4|"Half" quoted "title"|"|""|',
    b'5|"never closed|2001',
    b'"6"|""|\x85',
    b"1|Newer line for the same id",
    b"x|No id",
    b" \t",
    b'7|"' + b'long ""x"" |' * 5000 + b'"|1950',
]


def _make_ratings(rng: random.Random) -> list[tuple]:
    values = [1.0, 2.0, 3.0, 3.0, 4.0, 4.0, 5.0, 2.5, 3.3, -1.0, 0.0, 10.0, None]
    timestamps = [
        0,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        1_704_067_200,
        1_704_067_200,
        1_704_153_599,
        253_402_300_799,
        None,
    ]
    user_ids = [
        *USER_IDS[1:-4],
        *USER_IDS[-3:],
        *[GUEST_USER_ID] * 12,
        *[8] * 3,
        555,
        None,
    ]
    movie_ids = [*MOVIE_IDS[1:30], *MOVIE_IDS[-4:], *[50] * 10, 900, None]
    rows = [
        tuple(map(rng.choice, (user_ids, movie_ids, values, timestamps)))
        for _ in range(600)
    ]
    single_rating_rows = [
        (1000 + n, 2000 + n, 3.0, SECONDS_PER_DAY) for n in range(12)
    ] + [(1100 + n, 50, 4.0, SECONDS_PER_DAY) for n in range(12)]
    edge_cases = [
        (9, 31, None, SECONDS_PER_DAY),
        (9, 32, 0.0, SECONDS_PER_DAY),
        (999, 3, None, SECONDS_PER_DAY),
        *[(n, 33, 3.3, SECONDS_PER_DAY) for n in (4, 5, 6)],
    ]
    return (
        rows
        + rows[:40]
        + [(GUEST_USER_ID, 50, 4.0, SECONDS_PER_DAY)] * 30
        + single_rating_rows
        + edge_cases
    )


def _make_movies(rng: random.Random) -> list[tuple]:
    titles = EDGE_CASE_TITLES + [f"Feature {n}" for n in range(len(MOVIE_IDS))]
    dates = ["07-Mar-1994", "09031995", "n/a", "", "199", "١٩٩٤", None]
    flags = [0] * 16 + [1, 1, 2, None]
    return [
        (movie_id, title, rng.choice(dates), None, None, *rng.choices(flags, k=19))
        for movie_id, title in zip(MOVIE_IDS, titles)
    ]


def _make_users(rng: random.Random) -> list[tuple]:
    ages = [-1, 0, 17, 18, 25, 35, 45, 55, 100, 101, None] * 3
    genders = ["M", "F", "F", "m", "F ", "", None]
    occupations = [
        "baker",
        "BAKER",
        "self-employed",
        "3d modeller",
        "ébéniste",
        'a,"b"\n',
        "",
        None,
        *"stuvwx",
    ]
    return [
        (
            user_id,
            age,
            rng.choice(genders),
            rng.choice(occupations),
            rng.choice(["01002", "K1A0B", None]),
        )
        for user_id, age in zip(USER_IDS, ages)
    ]


def _make_factors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Generate factor vectors in multiples of 1/16 so that many scores tie. Some are duplicates and two are zero."""
    vectors = [[1.75] + [rng.randint(-4, 4) / 16 for _ in range(19)] for _ in ids]
    vectors[5] = vectors[6] = vectors[-2] = vectors[1]
    vectors[8] = vectors[9] = [0.0] * 20
    return rng.sample(list(zip(ids, vectors)), len(ids))


def _make_stored_recs(rng: random.Random) -> list[tuple]:
    scores = [5.7, 4.996, 4.5, 4.5, 4.125, 3.5, 3.25, 2.675, 0.5, 0.0, -0.7]
    recs_per_user = dict.fromkeys(USER_IDS[:-1], 10) | {
        GUEST_USER_ID: 38,
        5: 1,
        555: 12,
    }
    return [
        (user_id, movie_id, rng.choice(scores))
        for user_id, num_recs in recs_per_user.items()
        for movie_id in rng.sample([*MOVIE_IDS[:-2], BIG_ID, 900], num_recs)
    ]


def _make_page_requests(rng: random.Random) -> list[tuple]:
    genre_filters = [
        None,
        None,
        [],
        [None],
        ["drama"],
        ["Action", "Action", None],
        ["Unknown"],
        list(GENRES[:9]),
    ]
    requested_at = datetime(2024, 8, 1, tzinfo=timezone.utc)
    rows = [
        (
            request_id,
            requested_at,
            rng.choice(["recommend", "recommend", "similar", "similar", "Recommend"]),
            rng.choice([*USER_IDS, *[GUEST_USER_ID] * 15, 555, 12345, None]),
            rng.choice([None, -1, 3, 7, 15, 99]),
            rng.choice(genre_filters),
            rng.choice([*EDGE_CASE_TITLES, *["Twin"] * 8, "No such movie"]),
        )
        for request_id in range(200)
    ]
    return rows + rows[:30]


def _make_rating_lines(rng: random.Random, ratings: list[tuple]) -> list[str]:
    complete_rows = [row for row in ratings if None not in row]
    update_lines = [
        f"{u}\t{m}\t{rng.randint(1, 5)}\t{ts + rng.randint(-1, 1)}"
        for u, m, _, ts in complete_rows[:150]
    ]
    new_lines = [
        f"{rng.choice(USER_IDS)}\t{rng.randint(1, 7)}\t{rng.randint(2, 10) / 2}\t5"
        for _ in range(150)
    ]
    return (
        update_lines
        + new_lines
        + new_lines[:20]
        + ["007\t1\t4.0\t9", "7\t01\t04\t9"]
        + MALFORMED_RATING_LINES
    )


def _make_landing_rows(lines: list, file_name: str) -> list[tuple]:
    return [
        (line_id, f"site{line_id // 100}/{file_name}", line)
        for line_id, line in enumerate(lines, start=1)
    ]


def _make_archives() -> list[tuple]:
    required_entries = [
        (
            "set/u.data",
            b"1\t2\t3\t4\r\n\r\n5\t6\tx\t8\tmore\n1\t2\t3\r4\n9\t10\t4.5\t12",
        ),
        ("set/u.item", b"\n".join(MOVIE_LINES) + b"\n"),
        ("set/u.user", b"1|30|F|caf\xe9 owner|01002\n"),
        ("set/u.genre", b""),
        ("set/u.occupation", b"baker\n"),
    ]
    ambiguous_entries = [
        ("menu.data", b"0\t0\t0\t0"),
        ("u.data/", b""),
        ("a/u.data", b"1\t1\t1\t1\n"),
        ("u.data", b"2"),
    ]
    uncompressed_zip = make_zip(
        [*required_entries, ("notes", b"intact")], zipfile.ZIP_STORED
    )
    contents = [
        make_zip(required_entries),
        make_zip(required_entries),
        make_zip(ambiguous_entries),
        make_zip([("u.data", b"first"), ("u.data", b"second")]),
        make_zip([("u.data", b"intact"), ("u.data", b"x")], zipfile.ZIP_STORED).replace(
            b"intact", b"broken"
        ),
        make_zip([]),
        uncompressed_zip.replace(b"intact", b"broken"),
        make_zip(required_entries)[:-30],
        b"not a zip",
        b"",
        None,
    ]
    return [(BIG_ID + i, "download.zip", content) for i, content in enumerate(contents)]
