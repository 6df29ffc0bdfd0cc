"""Tests for the toxicity classifier: held-out accuracy and fairness on neutral mentions of identity groups.

The abusive sentences are synthetic test data.
"""

import zlib
from itertools import product

import pytest
from pyspark.sql.functions import col, when

from marquee.llm import queries, toxicity
from marquee.llm.corpus import in_fold, read_corpus_table
from tests.comparing import rows
from tests.llm import samples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def biased_examples(spark):
    """Return documents and labels that induce bias by using two identity terms only in toxic examples."""
    insults = ["vile", "rotten", "filthy", "useless", "nasty", "dumb"]
    nouns = ["neighbours", "teachers", "painters", "cooks", "players", "singers"]
    benign_words = ["kind", "busy", "tall", "early", "happy", "calm", "here", "ready"]
    abusive = [
        f"the {group} {noun} are {word}"
        for group, noun, word in product(["gay", "muslim"], nouns, insults)
    ]
    benign = [
        f"the {modifier} {noun} are {word}"
        for modifier, noun, word in product(
            ["new", "local", "old"], nouns, benign_words
        )
    ]
    labels = [
        (doc_id, int(doc_id < len(abusive)))
        for doc_id in range(len(abusive) + len(benign))
    ]
    return samples.documents(spark, enumerate(abusive + benign)), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def score_texts(spark, model, texts):
    docs = samples.documents(spark, enumerate(texts))
    return [score for _, score in rows(docs.select("doc_id", model.score("text")))]


def test_pairing_removes_identity_bias_and_still_detects_abuse(spark):
    docs, labels = biased_examples(spark)
    neutral = [
        "the gay teachers are kind",
        "my muslim neighbours cook well",
        "the straight teachers are kind",
    ]
    abusive = [
        "the christian cooks are vile",
        "the gay cooks are filthy",
        "those painters are useless",
    ]
    baseline_model = toxicity.train_toxicity(
        docs, labels, toxicity.TrainingSettings(pairing=0.0)
    )
    paired_model = toxicity.train_toxicity(docs, labels)
    assert min(score_texts(spark, baseline_model, neutral[:2])) > 0.5
    group_score, other_group_score, counterfactual_score = score_texts(
        spark, paired_model, neutral
    )
    assert (
        max(group_score, other_group_score) < 0.1
        and abs(group_score - counterfactual_score) < 0.01
    )
    assert min(score_texts(spark, paired_model, abusive)) > 0.5


def test_held_out_documents_are_classified_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored = rows(queries.toxicity_scores(spark, medium_dir))
    assert [row[:2] for row in scored] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for (n,) in rows(docs, "doc_id")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    true_labels = dict(rows(labels, "doc_id", "toxic"))
    outcomes = [
        (true_labels[n], predicted)
        for n, held_out, _, predicted in scored
        if held_out and n in true_labels
    ]
    assert sum(label == predicted for label, predicted in outcomes) >= 0.95 * len(
        outcomes
    )
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))

    flipped = labels.withColumn(
        "toxic", when(in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    docs.drop("lang", "source").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == scored


def test_detects_abuse_at_end_of_long_text(spark):
    model = toxicity.train_toxicity(
        *biased_examples(spark), toxicity.TrainingSettings(max_examples=150)
    )
    clean_score, abusive_score = score_texts(
        spark,
        model,
        [
            f"{'word ' * 200_000}{suffix}"
            for suffix in ("kind and calm", "vile and dumb")
        ],
    )
    assert abusive_score > 0.5 > clean_score


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = spark.createDataFrame(
        [(None, 1), (1, 0), (3, None), (4, 1), (4, 0), (5, 1), (6, 0), (404, 1)],
        LABELS_SCHEMA,
    )
    model = toxicity.train_toxicity(odd_docs, labels)
    scores = dict(rows(odd_docs.select("text", model.score("text"))))
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert rows(toxicity.drop_toxic(odd_docs, model)) == [
        row for row in rows(odd_docs) if scores[row[1]] < 0.5
    ]


def test_duplicate_doc_ids_do_not_inflate_training_sample(spark):
    docs = samples.documents(spark, [(1, f"text {i}") for i in range(50)])
    model = toxicity.train_toxicity(
        docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert score_texts(spark, model, ["text"]) == pytest.approx([1 / 4])


@pytest.mark.parametrize("labels, score", [([], 1 / 3), ([(4, 0), (6, 0)], 1 / 5)])
def test_drops_nothing_when_trained_without_toxic_examples(
    spark, odd_docs, no_docs, labels, score
):
    model = toxicity.train_toxicity(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert score_texts(spark, model, ["anything", None]) == pytest.approx([score] * 2)
    assert toxicity.drop_toxic(no_docs, model).isEmpty()
