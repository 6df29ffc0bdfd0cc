"""Tests for boilerplate removal against the reference SQL and hand-computed results."""

import pytest

from marquee.llm import line_dedup, queries
from marquee.llm.corpus import read_corpus_table
from tests.comparing import assert_same_table, rows
from tests.llm import samples


def assert_matches_sql(docs):
    stripped_df = line_dedup.strip_boilerplate(docs).select(
        "row.doc_id", "host", "n_lines", "n_removed", "text"
    )
    assert_same_table(stripped_df, samples.run_sql(queries.BOILERPLATE_LINES_SQL, docs))


def test_sample_corpus_matches_sql(spark, medium_dir):
    expected = samples.run_sql(
        queries.BOILERPLATE_LINES_SQL, read_corpus_table(spark, medium_dir, "documents")
    )
    assert sum(expected["n_removed"].to_pylist()) > 100
    assert_same_table(queries.boilerplate_lines(spark, medium_dir), expected)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_inputs_match_sql(request, table):
    assert_matches_sql(request.getfixturevalue(table))


def test_line_frequency_threshold_applies_per_host(spark):
    small_host_rows = [
        (n, f"own {n}\n  Menu\r\n\nown {n}\nMenu", f"https://Small.example/page {n}")
        for n in range(3)
    ]
    large_host_rows = [
        (10 + n, f"own {n}" + "\nMenu\nMenu" * (n < 3), "large") for n in range(6)
    ]
    docs = samples.with_conflicting_columns(
        samples.documents(
            spark, [*small_host_rows, *large_host_rows, (20, "Menu", "single")]
        )
    )
    cleaned_df = line_dedup.remove_boilerplate(docs, max_ratio=0.5)
    unchanged_rows = [
        (doc_id, text, len(text))
        for doc_id, text, _ in [*large_host_rows, (20, "Menu", "")]
    ]
    assert (
        rows(cleaned_df, "doc_id", "text", "n_chars")
        == [(n, f"own {n}\n\nown {n}", 12) for n in range(3)] + unchanged_rows
    )
    assert cleaned_df.dtypes == docs.dtypes
    assert rows(cleaned_df.drop("text", "n_chars")) == rows(
        docs.drop("text", "n_chars")
    )


def test_skewed_host_matches_sql_without_broadcast_joins(spark, as_if_huge_corpus):
    pages = [
        (n, f"line {n}\nshared {n % 7}\nrare {n % 150}", "hot" if n % 4 else None)
        for n in range(240)
    ]
    assert_matches_sql(samples.documents(spark, pages).coalesce(4))


def test_removes_shared_lines_from_very_long_pages(spark):
    long_page = "\n".join(map(str, range(50_000)))
    docs = samples.documents(spark, [(n, f"{long_page}\nend {n}") for n in range(3)])
    assert rows(line_dedup.remove_boilerplate(docs), "text") == [
        (f"end {n}",) for n in range(3)
    ]


def test_rejects_invalid_max_ratio(no_docs):
    with pytest.raises(ValueError, match="ratio"):
        line_dedup.strip_boilerplate(no_docs, max_ratio=0)
