"""Queries that run each corpus operator on a full table, with equivalent DuckDB SQL where it can be expressed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from marquee.llm import language_model, line_dedup, packing, toxicity, warc
from marquee.llm.byte_bpe import BytePairCodec
from marquee.llm.corpus import in_fold, read_corpus_table, vocabulary_path
from marquee.llm.exact_dedup import exact_duplicate_groups
from marquee.llm.kernels.identifiers import KINDS
from marquee.llm.near_dedup import SimilaritySettings, near_duplicate_classes
from marquee.llm.neighbours import SearchSettings, nearest_neighbours
from marquee.llm.personal_data import identifier_spans
from marquee.plans.workspace import Scratch, resolve_output_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the e-mail addresses, IP addresses, card numbers and phone numbers in every document.

    ``spans`` lists every match as kind:start:end. The per-kind counts and ``base_sha256``, a digest of the span list,
    cover only unobfuscated matches; ``n_disguised`` counts the obfuscated ones.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_spans = docs.select("doc_id", identifier_spans("text").alias("spans"))
    doc_spans = doc_spans.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    )
    return doc_spans.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        sha2(_listed("plain"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
        expr("bigint(size(spans) - size(plain)) AS n_disguised"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to seekable WARC files, then read each record back by offset and return its metadata.

    A page that duplicates the payload of a page with a lower id becomes a revisit record that ``refers_to`` that id.
    """
    archive_dir = resolve_output_folder(spark, output_dir, "archives")
    with Scratch(spark) as scratch:
        staging_dir = scratch.new_path()
        warc.write_pages(read_corpus_table(spark, data_dir, "pages"), staging_dir)
        failure = (
            warc.normalise_archives(spark, staging_dir, archive_dir)
            .filter("error IS NOT NULL")
            .first()
        )
    if failure:
        raise ValueError(f"{failure.archive} is incomplete: {failure.error}")
    return warc.describe_pages(warc.read_records(warc.read_index(spark, archive_dir)))


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    groups = exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY content ORDER BY n DESC, doc_id NULLS LAST)
"""


def boilerplate_lines(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = line_dedup.MAX_RATIO,
    min_pages: int = line_dedup.MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate: lines that appear in too many documents from the same source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    stripped = line_dedup.strip_boilerplate(docs, "source", max_ratio, min_pages)
    return stripped.select("row.doc_id", "host", "n_lines", "n_removed", "text")


BOILERPLATE_LINES_SQL = rf"""
WITH pages_of_hosts AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, text,
        coalesce(nullif(lower(regexp_extract(source, '^\w+://(?:[^/?#]*@)?([^/?#:]+)', 1)), ''), source, '') AS host
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (
        SELECT page, host, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM pages_of_hosts
    )
), boilerplate AS (
    SELECT host, bare, true AS removed
    FROM lines JOIN (SELECT host, count(*) AS host_pages FROM pages_of_hosts GROUP BY host) USING (host)
    WHERE bare != ''
    GROUP BY host, bare, host_pages
    HAVING count(DISTINCT page) >= {line_dedup.MIN_PAGES} AND count(DISTINCT page) / host_pages > {line_dedup.MAX_RATIO}
)
SELECT doc_id, host, count(line) AS n_lines, count(removed) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') END AS text
FROM pages_of_hosts LEFT JOIN lines USING (page, host) LEFT JOIN boilerplate USING (host, bare)
GROUP BY page, doc_id, host
"""


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.CAPACITY,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and the CRC-32 of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), capacity
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One of five folds is excluded from training and flagged ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int = language_model.DEPTH
) -> DataFrame:
    """Score every document with context-tree weighting and word-count models. One of seven folds is ``held_out``."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(7, 2), depth
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded text."""
    codec = BytePairCodec(vocabulary_path(RANKS_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def similar_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    every: int = 100,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % every == 0), k, settings
    )


def _listed(spans_col: str) -> Column:
    formatted = transform(
        spans_col, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
