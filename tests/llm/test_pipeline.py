"""End-to-end pipeline tests on a corpus with injected test cases. The toxic text and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marquee import cli
from marquee.llm import queries
from marquee.llm.corpus import vocabulary_path
from marquee.sources.attempts import find_latest_committed_attempt
from tests.comparing import rows
from tests.llm import samples


def write_corpus(spark, directory, docs, labels):
    docs.write.parquet(str(directory / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    clean = {n: samples.generate_text(n, 120) for n in range(100, 160)}
    abusive = {
        n: f"{samples.generate_text(n, 110)} you witless buffoon"
        for n in range(200, 230)
    }
    input_texts = {
        n: f"{text}\nAll rights reserved" if n % 2 else text
        for n, text in clean.items()
    } | abusive
    input_texts |= {
        300: clean[100],
        301: f"{clean[102]} indeed",
        104: f"{clean[104]} ann [at] example [dot] org",
    }
    docs = samples.with_conflicting_columns(
        samples.documents(spark, [*input_texts.items(), *samples.make_edge_case_rows()])
    )
    labels = [
        (n, int(n in abusive)) for n in [*range(100, 150), *range(200, 220), 1, 6, 7]
    ]
    data_dir = write_corpus(spark, tmp_path, docs, labels)
    output_dir = str(tmp_path / "out")

    def interrupt(*_):
        raise InterruptedError

    *earlier_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*earlier_stages, (last_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, interrupt) for name, _ in earlier_stages), last_stage],
    )
    chunks = corpus_pipeline.run(spark, data_dir, output_dir)

    for name, _ in earlier_stages:
        assert (
            spark.read.parquet(
                find_latest_committed_attempt(spark, f"{output_dir}/{name}")
            ).dtypes
            == docs.dtypes
        )
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    injected_rows = rows(chunks.filter("doc_id BETWEEN 100 AND 400"), "doc_id", "ids")
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in injected_rows
    }
    assert decoded_texts == clean | {104: f"{clean[104]} [EMAIL]"}
    edge_case_ids = rows(
        chunks.filter(
            "piece = 0 AND (doc_id IS NULL OR doc_id NOT BETWEEN 100 AND 400)"
        ),
        "doc_id",
    )
    assert [doc_id for (doc_id,) in edge_case_ids] == [
        None,
        -(2**63),
        1,
        4,
        5,
        5,
        6,
        7,
        2**63 - 1,
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path, no_docs):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, no_docs, [])
    ).isEmpty()


def test_cli_runs_operator(spark, small_dir, tmp_path):
    args = [
        "boilerplate_lines",
        "--input",
        small_dir,
        "--output",
        str(tmp_path),
        "--min-pages",
        "2",
    ]
    assert cli.main(args, [queries]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "boilerplate_lines.parquet"))
        .filter("n_removed > 0")
        .count()
        > 0
    )
