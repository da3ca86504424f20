"""Tests for the corpus pipeline stages on a synthetic corpus with toxic text, duplicates and edge-case rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from meancross.llm.queries import PIECE_VOCABULARY, vocabulary_path
from meancross.scratch import materialize
from meancross.sources.tables import read_table
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import make_arrow_table

CLEAN = {doc_id: generate_text(doc_id, 120) for doc_id in range(400)} | {
    400: None,
    401: " ",
    None: generate_text(999, 120),
}
TOXIC = {
    doc_id: f"{generate_text(doc_id, 120)} gnarp blorfhead"
    for doc_id in range(500, 560)
}
EXACT_COPIES = {600: CLEAN[1].replace(" ", "\n"), 601: CLEAN[2], 602: ""}
NEAR_COPIES = {
    doc_id: replace_random_words(CLEAN[3], doc_id, 1) for doc_id in range(700, 710)
}
TEXTS = CLEAN | TOXIC | EXACT_COPIES | NEAR_COPIES


def write_corpus(data_dir, rows) -> str:
    lang_source_pairs = [("en", "src0"), ("en", "src1"), (None, None), ("de", "src1")]
    docs = [
        (doc_id, text, *lang_source_pairs[i % 4], len(text or ""))
        for i, (doc_id, text) in enumerate(rows)
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id, _ in rows[::2]]
    documents = make_arrow_table(
        docs, "doc_id long, text string, lang string, source string, n_chars long"
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*TEXTS.items(), (5, CLEAN[5])])
    docs = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    docs = docs.withColumns({"domain": F.lit("mine"), "epoch": F.lit(None).cast("int")})
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = docs.toArrow().to_pylist()
        assert_conflicting_columns_preserved(outputs[name])

    ids_by_stage = {
        name: sorted((row["doc_id"] for row in rows), key=str)
        for name, rows in outputs.items()
    }
    assert ids_by_stage["toxicity"] == sorted(
        [*CLEAN, 5, *EXACT_COPIES, *NEAR_COPIES], key=str
    )
    assert ids_by_stage["exact_dedup"] == sorted([*CLEAN, *NEAR_COPIES], key=str)
    assert ids_by_stage["near_dedup"] == sorted(CLEAN, key=str)
    assert (
        len(set(ids_by_stage["mixing"]))
        == len(ids_by_stage["mixing"])
        == pytest.approx(0.6 * len(CLEAN), abs=6)
    )
    assert sum(row["source"] == "src1" for row in outputs["mixing"]) == pytest.approx(
        0.6 * 400 * 3 / 7, abs=3
    )
    assert ids_by_stage["encoding"] == ids_by_stage["mixing"]
    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))
    assert all(
        tokenizer.decode(row["piece_ids"]) == (TEXTS[row["doc_id"]] or "")
        for row in outputs["encoding"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "piece_ids"]
    assert result.isEmpty()
