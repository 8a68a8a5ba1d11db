"""End-to-end tests for the five-stage pipeline. The toxic word and email address are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text


def write_corpus(spark, output_dir, doc_rows, label_rows) -> str:
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    labels_df = corpus.make_dataframe(
        spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()
    )
    labels_df.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> list:
    """Record each stage's input schema and the number of input rows with an incorrect n_chars."""
    recorded_inputs = []

    def wrap_stage(stage):
        def stage_spy(spark, docs, sf_dir):
            recorded_inputs.append(
                (docs.dtypes, docs.filter("NOT n_chars <=> length(text)").count())
            )
            return stage(spark, docs, sf_dir)

        return stage_spy

    stages = [(name, wrap_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return recorded_inputs


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_path, stage_inputs):
    clean_docs = {key: generate_text(key, 80) for key in range(60)}
    toxic_docs = {key: generate_text(key, 80) + " zwyxer" * 4 for key in range(60, 100)}
    passage = generate_text(1000, 60)
    edge_case_docs = {
        100: clean_docs[0],
        101: clean_docs[1] + " more",
        102: f"{generate_text(102, 80)}({passage})",
        103: f"{generate_text(103, 80)}[{passage}]",
        104: "write to someone@example.com today",
        105: None,
        106: "",
    }
    rows = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *edge_case_docs.items(),
        (2, clean_docs[2]),
        (None, "no id"),
    ]
    label_rows = [(key, int(key in toxic_docs)) for key in range(10, 90)]
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, label_rows)
    )

    expected = clean_docs | {
        102: f"{generate_text(102, 80)}()",
        103: f"{generate_text(103, 80)}[]",
        -1: "no id",
    }
    expected |= {104: "write to [EMAIL] today", 105: "", 106: ""}
    encode = Tokenizer.from_file(tokenizer_path).encode
    by_document = corpus.grouped(
        pieces_df.fillna({"doc_id": -1}).collect(), "doc_id", "start"
    )
    assert {
        key: [token for row in piece_rows for token in row.ids]
        for key, piece_rows in by_document.items()
    } == {
        key: [*encode(text, add_special_tokens=False).ids, 2]
        for key, text in expected.items()
    }
    assert stage_inputs == [(stage_inputs[0][0], 0)] * 5


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
