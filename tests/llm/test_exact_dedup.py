"""Tests for exact deduplication against the reference SQL, including hash collisions and data skew."""

import pytest
from pyspark.sql.functions import length

from marquee.llm import exact_dedup, queries
from marquee.llm.corpus import read_corpus_table
from tests.comparing import assert_same_table, rows
from tests.llm import samples


def assert_matches_sql(docs):
    groups_df = exact_dedup.exact_duplicate_groups(docs).withColumnRenamed(
        "digest", "text_sha256"
    )
    assert_same_table(groups_df, samples.run_sql(queries.EXACT_DUPLICATES_SQL, docs))


def test_sample_corpus_matches_sql(spark, medium_dir):
    expected = samples.run_sql(
        queries.EXACT_DUPLICATES_SQL, read_corpus_table(spark, medium_dir, "documents")
    )
    assert_same_table(queries.exact_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_inputs_match_sql(request, table):
    assert_matches_sql(request.getfixturevalue(table))


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    docs = samples.documents(
        spark,
        [(1, "ab"), (3, "a b"), (2, "a\tb"), (None, "ab "), (4, "a\xa0b"), (5, "AB")],
    )
    groups = rows(
        exact_dedup.exact_duplicate_groups(docs),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    expected_ab_group = [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
    ]
    assert groups == [*expected_ab_group, (4, 4, 1, True), (5, 5, 1, True)]


def test_skewed_text_and_identical_rows_match_sql(spark, as_if_huge_corpus):
    duplicates = [(doc_id, "hot" + " " * (doc_id % 3)) for doc_id in range(60)]
    assert_matches_sql(
        samples.documents(
            spark, [*duplicates, *[(99, "again")] * 40, (100, "alone")]
        ).repartition(7)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = samples.documents(
        spark, [(doc_id, "abc"[doc_id % 3] * (1 + doc_id % 2)) for doc_id in range(30)]
    )
    columns = ("doc_id", "keep_id", "group_size", "kept")
    groups_df = exact_dedup.exact_duplicate_groups(docs.repartition(4), digest=length)
    assert rows(groups_df, *columns) == [
        (doc_id, doc_id % 6, 5, doc_id < 6) for doc_id in range(30)
    ]
    assert rows(exact_dedup.drop_exact_duplicates(docs, digest=length), "doc_id") == [
        (n,) for n in range(6)
    ]


def test_drop_duplicates_preserves_full_rows_without_python_udfs(odd_docs):
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    plan = samples.get_physical_plan(deduplicated_df)
    assert plan.count("Exchange") == 2 and "Python" not in plan
    assert deduplicated_df.columns == odd_docs.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(odd_docs))
    assert rows(deduplicated_df, "doc_id") == rows(
        exact_dedup.exact_duplicate_groups(odd_docs).filter("kept"), "doc_id"
    )
