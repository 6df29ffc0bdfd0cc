"""Skew-resistant exact deduplication using built-in functions. Safe even if one text is a third of the corpus.

Duplicates are aggregated in three stages: within each input partition, within each salted group of a digest, and
across salts. A hot key therefore reaches its final task as at most ``SALTS`` rows. The digest is only used for
partitioning: every stage groups by the full content, so hash collisions never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from marquee.llm.corpus import nulls_last_sort_key, sanitize_text, row_struct
from marquee.plans.joins import join_dimensions
from marquee.plans.runs import count_runs, expand_runs
from marquee.plans.workspace import freeing_shuffles, materialize

SALTS = 64

TextFunction = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from ``text``."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(content, 256)


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: TextFunction = without_whitespace,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each row of ``docs``.

    Texts are duplicates if they are equal after ``normalise``. Each group keeps the row whose original text has the
    most characters, breaking ties by lowest id, nulls last. Null text is treated as empty. Every row counts towards
    ``group_size``, and exactly one row per group is ``kept``, even if that row is repeated. Empty input gives no rows.
    """
    hashed_df = _with_content_digest(docs.select("doc_id", "text"), normalise, digest)
    variant = row_number().over(Window.partitionBy("digest").orderBy("content"))
    groups_df = _aggregate_by_content(hashed_df).withColumn("variant", variant)
    with freeing_shuffles(docs.sparkSession):
        # The digest alone identifies its first variant, so content is only stored for hash collisions.
        groups_df = materialize(
            groups_df.withColumn("content", when(col("variant") > 1, col("content")))
        )

    group_key = concat_ws(":", "digest", coalesce("variant", lit(1))).alias("group")
    collisions_df = groups_df.filter("variant > 1").select("content", "variant")
    if collisions_df.isEmpty():
        hashed_df = hashed_df.withColumn("variant", lit(1))
    else:
        hashed_df = join_dimensions(hashed_df, {"content": collisions_df}, "left")
    members_df = materialize(count_runs(hashed_df.select(group_key, "rank")))
    canonical_df = groups_df.select(
        group_key, "digest", "group_size", col("rank").alias("best")
    )
    return expand_runs(
        join_dimensions(members_df, {"group": canonical_df}), "copy"
    ).select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        expr("rank = best AND copy = 1").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = without_whitespace,
    digest: TextFunction = sha256,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`exact_duplicate_groups` keeps, with all their columns.

    Ties on both length and id are broken arbitrarily.
    """
    return _aggregate_by_content(
        _with_content_digest(docs, normalise, digest),
        min_by("row", "rank").alias("row"),
    ).select("row.*")


def _with_content_digest(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    rank = struct(
        (-length(sanitize_text())).alias("brevity"), *nulls_last_sort_key("doc_id")
    )
    normalised_df = docs.select(
        row_struct(), rank.alias("rank"), normalise(sanitize_text()).alias("content")
    )
    return normalised_df.withColumn("digest", digest(col("content")))


def _aggregate_by_content(hashed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per distinct content with its minimum ``rank`` and its ``group_size``, partitioned by digest.

    Each partition has a single salt, so partial aggregation before the first shuffle reduces it to one row per
    content. Unlike a random salt, this one is deterministic across task retries.
    """
    aggs = [F.min("rank").alias("rank"), *extra_aggs]
    salted_df = hashed_df.withColumn("salt", spark_partition_id() % SALTS)
    partial_df = salted_df.groupBy("digest", "salt", "content").agg(
        count("*").alias("group_size"), *aggs
    )
    repartitioned_df = partial_df.drop("salt").repartition("digest")
    return repartitioned_df.groupBy("digest", "content").agg(
        F.sum("group_size").alias("group_size"), *aggs
    )
