"""Near-duplicate detection with weighted MinHash and locality-sensitive hashing (LSH).

Each text is represented as a TF-IDF vector of its lowercased word shingles. The vector's signature, computed by
consistent weighted sampling, is split into bands. Two texts share an edge if they match on a band and their exact
weighted Jaccard similarity meets the threshold. Clusters (``class_id``) are the connected components of this graph.

A shingle that occurs in ``df`` of the ``N`` distinct texts has weight ``tf * (1 + ln(N / df) / ln(N))``. Dividing by
``ln(N)`` keeps the rarest shingle at twice the weight of the most common at any corpus size. Without it, the more
often a text were copied with small edits, the more the edits would outweigh the shared content.

Buckets are neither capped nor expanded into all pairs. Instead, members are compared with a single pivot. Any edge
still missing has an endpoint outside its bucket's largest cluster. Those texts, flagged ``stray``, are compared
exactly with their candidates in tiles of bounded size, which emit only edges that merge two clusters.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
)

from marquee.llm.blocks import Blocks, repartition_evenly
from marquee.llm.components import connected_components, relabel
from marquee.llm.corpus import nulls_last_sort_key, sanitize_text, row_struct
from marquee.llm.kernels import shingles
from marquee.llm.kernels.tiles import link_classes
from marquee.plans.joins import broadcast_if_small, join_dimensions
from marquee.plans.runs import count_runs, expand_runs
from marquee.plans.sizing import shuffle_partitions
from marquee.plans.totals import share_pct
from marquee.plans.workspace import Scratch, freeing_shuffles, materialize

# Approximate maximum number of shingles per tile side. Each text adds a fixed overhead to its shingle count.
TILE_SHINGLES = 1_000_000
SHINGLES_PER_TEXT = 100


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash LSH settings: shingles of ``width`` words, and ``bands`` bands of ``rows`` samples each.

    With the defaults, the false negative rate is 1 in 14,000 at the ``threshold`` and 1 in a billion at 0.9.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.bands, self.rows) < 1:
            raise ValueError(
                f"Sizes must be positive, and the threshold above 0 and at most 1: {self}"
            )


def near_duplicate_classes(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every input row.

    The row with the lowest id (nulls last) supplies its cluster's ``class_id`` and is the only one marked ``kept``,
    even if that row is duplicated. A text shorter than the shingle width is a single shingle. Null, empty and blank
    texts form one cluster. Empty input returns no rows.
    """
    hashed_docs = _with_digest(docs.select("doc_id", "text"))
    with freeing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        clusters = materialize(
            _cluster_texts(
                _distinct_texts(hashed_docs, scratch.store), settings, scratch
            )
        )
    members = materialize(count_runs(hashed_docs.select("digest", "row.doc_id")))
    return expand_runs(
        join_dimensions(members, {"digest": clusters}), "copy"
    ).selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "leads AND doc_id <=> class_id AND copy = 1 AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_classes` marks as ``kept``, with all their columns."""
    with freeing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        texts = _distinct_texts(_with_digest(docs), materialize)
        duplicates = materialize(
            _cluster_texts(texts, settings, scratch)
            .filter("NOT leads")
            .select("text_no")
        )
    restored_row = col("row").withField("text", when(col("row.text"), col("text")))
    deduplicated = texts.rows.join(
        broadcast_if_small(duplicates), "text_no", "left_anti"
    )
    return deduplicated.select(restored_row.alias("row")).select("row.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    """Return each ``text``, its SHA-256 ``digest`` and its ``row``, with ``row.text`` replaced by a not-null flag."""
    rows = docs.select(row_struct(), sanitize_text().alias("text"))
    row_metadata = col("row").withField("text", col("row.text").isNotNull())
    return rows.select(
        row_metadata.alias("row"), "text", unhex(sha2("text", 256)).alias("digest")
    )


def _distinct_texts(
    hashed_docs: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> Blocks:
    """Deduplicate texts by digest, keeping the first row of each. Duplicates are combined before the shuffle."""
    sort_key = struct(*nulls_last_sort_key("row.doc_id"), to_json("row"))
    texts = hashed_docs.groupBy("digest").agg(
        first("text").alias("text"),
        min_by("row", sort_key).alias("row"),
        count("*").alias("copies"),
    )
    return Blocks.of(texts.withColumn("text_no", monotonically_increasing_id()), store)


def _cluster_texts(
    texts: Blocks, settings: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Return ``text_no``, ``digest``, ``class_id``, ``class_size`` and ``leads`` for each distinct text.

    ``leads`` is true for the representative text of each cluster.
    """
    roots = _find_similar_components(
        _vectorize_texts(texts, settings, scratch), settings.threshold, scratch
    )
    rank = struct(*nulls_last_sort_key("row.doc_id"), "digest").alias("rank")
    members = texts.rows.select(
        "text_no", "digest", "copies", rank, col("text_no").alias("root")
    )
    members = scratch.store(relabel(members, "root", roots))
    clusters = members.groupBy("root").agg(
        F.min("rank").alias("leader"), F.sum("copies").alias("class_size")
    )
    return join_dimensions(members, {"root": clusters}).selectExpr(
        "text_no",
        "digest",
        "leader.doc_id AS class_id",
        "class_size",
        "digest = leader.digest AS leads",
    )


def _vectorize_texts(
    texts: Blocks, settings: SimilaritySettings, scratch: Scratch
) -> DataFrame:
    """Compute corpus-wide shingle document frequencies, then the texts' TF-IDF vectors and LSH buckets."""
    doc_freqs = scratch.store(
        texts.totals(
            partial(shingles.count_texts, width=settings.width), ["text"], at_least=2
        )
    )
    sketch_block = partial(
        shingles.sketch, num_texts=texts.num_texts, **asdict(settings)
    )
    schema = "text_no bigint, weight double, shared_weight double, keys binary, weights binary, buckets array<bigint>"
    return scratch.store(
        texts.meet(["text_no", "text"], doc_freqs, sketch_block, schema)
    )


def _find_similar_components(
    vectors: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Find the connected components of texts that share an LSH bucket and meet the similarity threshold.

    A bucket's pivot is the member with the smallest share of unique content, which is usually the original text.
    """
    centrality = expr("struct(shared_weight / weight, -weight, text_no)").alias(
        "centrality"
    )
    entries = vectors.select(
        explode("buckets").alias("bucket"), col("text_no").alias("a"), centrality
    )
    buckets = entries.groupBy("bucket").agg(
        max_by("a", "centrality").alias("b"), count("*").alias("n")
    )
    pivots = scratch.store(buckets.filter("n > 1").drop("n"))
    members = scratch.store(
        join_dimensions(entries.drop("centrality"), {"bucket": pivots}).filter("a != b")
    )
    pivot_edges = scratch.store(
        _filter_similar_pairs(members.select("a", "b").distinct(), vectors, threshold)
    )
    roots = connected_components(pivot_edges, scratch)
    labeled_members = scratch.store(
        relabel(
            members.selectExpr("bucket", "a AS text_no", "a AS root"), "root", roots
        )
    )
    tiles = _partition_into_tiles(
        broadcast_if_small(_group_unresolved_buckets(labeled_members, scratch)).join(
            vectors, "text_no"
        ),
        scratch,
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: link_classes(tile, threshold), "a bigint, b bigint"
    )
    return connected_components(scratch.store(tile_edges), scratch, roots)


def _filter_similar_pairs(
    pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Keep the ``pairs`` of texts ``a`` and ``b`` whose weighted Jaccard similarity is at least ``threshold``."""
    vector = struct("weight", "keys", "weights")
    vectors_by_side = {
        side: vectors.select(col("text_no").alias(side), vector.alias(f"of_{side}"))
        for side in "ab"
    }
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each reference.
    overlap_udf = arrow_udf(shingles.overlaps, "double").asNondeterministic()
    scored_pairs = join_dimensions(pairs, vectors_by_side).withColumn(
        "overlap", overlap_udf("of_a.keys", "of_a.weights", "of_b.keys", "of_b.weights")
    )
    jaccard = expr("overlap / (of_a.weight + of_b.weight - overlap)")
    return scored_pairs.filter(jaccard >= threshold - shingles.TOLERANCE).select(
        "a", "b"
    )


def _group_unresolved_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets that still span multiple clusters, keyed by the largest cluster (``hub``)."""
    cluster_sizes = members.groupBy("bucket", "root").agg(count("*").alias("n"))
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        expr("max_by(root, (n, root)) AS hub"), count("*").alias("classes")
    )
    unresolved = scratch.store(bucket_stats.filter("classes > 1"))
    return scratch.store(
        join_dimensions(members, {"bucket": unresolved})
        .select("hub", "text_no", "root")
        .distinct()
    )


def _partition_into_tiles(texts: DataFrame, scratch: Scratch) -> GroupedData:
    """Partition each ``hub`` group into a grid: rows split the texts outside the hub cluster, columns split all texts.

    Each grid has enough tiles to bound the tile size and to fill the group's share of the shuffle partitions.
    """
    num_partitions = shuffle_partitions(texts)
    text_size = octet_length("keys") / 8 + SHINGLES_PER_TEXT
    is_outside_hub = col("root") != col("hub")
    group_sizes = texts.groupBy("hub").agg(
        F.sum(when(is_outside_hub, text_size)).alias("rows"),
        F.sum(text_size).alias("columns"),
    )
    min_splits = floor(sqrt(share_pct(group_sizes, "columns") / 100 * num_partitions))
    grid_dims = [
        greatest(min_splits, ceil(col(axis) / TILE_SHINGLES)).alias(axis)
        for axis in ("rows", "columns")
    ]
    with_grid_dims = join_dimensions(
        texts, {"hub": scratch.store(group_sizes.select("hub", *grid_dims))}
    )
    column_tiles = "transform(sequence(0, rows - 1), r -> (r * columns + pmod(hash(text_no), columns), false))"
    row_tiles = "transform(sequence(0, columns - 1), c -> (pmod(hash(text_no), rows) * columns + c, true))"
    replicated = with_grid_dims.selectExpr(
        "*",
        f"inline(concat({column_tiles}, if(root = hub, array(), {row_tiles}))) AS (tile, stray)",
    )
    with_partition_id = replicated.withColumn(
        "task", expr(f"int(pmod(hash(hub) + tile, {num_partitions}))")
    )
    return repartition_evenly(with_partition_id, "task", num_partitions).groupBy(
        "task", "hub", "tile"
    )
