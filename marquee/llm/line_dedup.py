"""Remove boilerplate: lines that appear on too large a fraction of a site's pages.

Only line hashes are shuffled, and their counts are pre-aggregated before the shuffle. Each host's boilerplate is
then joined back as one sorted array. Its size does not grow with the host's page count: it is bounded by the mean
number of lines per page divided by ``max_ratio``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marquee.llm.corpus import row_struct, with_text
from marquee.plans.joins import join_dimensions
from marquee.plans.workspace import Scratch, materialize

MAX_RATIO = 0.02
MIN_PAGES = 3

TRIM_CHARS = " \t\x0b\x0c\r"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host from a URL. Other values, such as source names, are returned unchanged."""
    # Crawled URLs are often too malformed for parse_url.
    host = regexp_extract(url, r"^\w+://(?:[^/?#]*@)?([^/?#:]+)", 1)
    return coalesce(nullif(lower(host), lit("")), url)


def strip_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each page's original ``row``, ``host``, cleaned ``text``, ``n_lines`` and ``n_removed``.

    A line is removed from all pages of a host if it appears on more than ``max_ratio`` of them and on at least
    ``min_pages`` pages. The minimum protects the content of small hosts. ``site`` holds a URL or a host name.

    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines are always kept, and a line
    counts once per page. Every row counts as a page, including duplicates and rows without text. Rows without
    a site are grouped as one host. A null text stays null and has no lines. Empty input returns no rows.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(
            f"The boilerplate ratio must lie above 0 and at most at 1, not at {max_ratio}"
        )
    host = coalesce(extract_host(site), lit("")).alias("host")
    boilerplate = _find_boilerplate_hashes(
        docs.select(host, "text"), max_ratio, min_pages
    )
    pages = join_dimensions(
        docs.select(host, row_struct()), {"host": boilerplate}, "left"
    )
    pages = pages.withColumn("lines", split("row.text", "\n"))
    pages = pages.withColumn(
        "kept", F.filter("lines", lambda line: ~_is_boilerplate(_hash_line(line)))
    )
    return pages.select(
        "row",
        "host",
        array_join("kept", "\n").alias("text"),
        expr("coalesce(array_size(lines), 0L)").alias("n_lines"),
        expr("coalesce(array_size(lines) - array_size(kept), 0L)").alias("n_removed"),
    )


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Clean the texts with :func:`strip_boilerplate`, keeping all rows and columns. A text may become empty."""
    stripped = strip_boilerplate(docs, site, max_ratio, min_pages)
    cleaned_docs = stripped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
    return with_text(cleaned_docs, col("text"))


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``host``'s sorted boilerplate line ``hashes`` and the binary search ``steps`` for that array."""
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(TRIM_CHARS)) != ""
    )
    line_hashes = pages.select(
        "host",
        explode(array_distinct(transform(non_blank_lines, _hash_line))).alias("line"),
    )
    line_counts = line_hashes.groupBy("host", "line").agg(count("*").alias("pages"))
    with Scratch(pages.sparkSession) as scratch:
        candidates = scratch.store(line_counts.filter(col("pages") >= min_pages))
        host_totals = scratch.store(
            pages.groupBy("host").agg(count("*").alias("host_pages"))
        )
        boilerplate = join_dimensions(candidates, {"host": host_totals}).filter(
            col("pages") / col("host_pages") > max_ratio
        )
        host_hashes = boilerplate.groupBy("host").agg(
            sort_array(collect_list("line")).alias("hashes")
        )
        steps = expr(
            "transform(sequence(int(ceil(log2(size(hashes)))), 0), power -> shiftleft(1, power))"
        )
        return materialize(host_hashes.withColumn("steps", steps))


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(TRIM_CHARS)))


def _is_boilerplate(line_hash: Column) -> Column:
    """Binary search ``hashes`` for ``line_hash``. A linear scan would be quadratic on duplicates of a very long page."""

    def search_step(state: Column, step: Column) -> Column:
        probe_idx = state["at"] + step
        return state.withField(
            "at",
            when(get("hashes", probe_idx) <= state["sought"], probe_idx).otherwise(
                state["at"]
            ),
        )

    initial_state = struct(line_hash.alias("sought"), lit(0).alias("at"))
    found = aggregate(
        "steps",
        initial_state,
        search_step,
        lambda state: get("hashes", state["at"]) == state["sought"],
    )
    return coalesce(found, lit(False))
