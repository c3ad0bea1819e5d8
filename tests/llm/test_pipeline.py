"""The corpus pipeline, stage by stage, on a small table with nulls, blanks and repeated texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root

WORDS = " ".join(f"word{k} follows number {k * 7}" for k in range(30))


@pytest.fixture(scope="module")
def docs(spark):
    columns = spark.read.parquet(f"{data_root() / 'odd'}/documents.parquet")
    leaked = spark.read.parquet(f"{data_root() / 'odd'}/benchmark.parquet").where(F.size(F.split("text", " ")) > 15).first().text
    # Made-up documents: copies, a near copy, a benchmark passage, nulls and blanks.
    texts = [WORDS, WORDS, WORDS.replace("word3 ", "word4 "), f"{WORDS[::-1]} {leaked}", " ".join(f"other{k} text {k}" for k in range(40)), None, "", " \n "]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i == 4 else "host", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, columns.schema)


def test_stages_keep_what_they_should(spark, docs):
    names, kept = [name for name, _ in corpus_pipeline.STAGES], [{0, 1, 2, 3, 4}, {0, 1, 2, 3, 4}, None, None]
    data_dir = str(data_root() / "odd")
    assert len(names) == 5
    for (_, stage), expected in zip(corpus_pipeline.STAGES[:-1], kept, strict=True):
        columns, docs = docs.columns, stage(spark, docs, data_dir)
        assert docs.columns == columns
        if expected is not None:
            assert {r.doc_id for r in docs.collect()} == expected
    left = {r.doc_id for r in docs.collect()}
    assert {0, 4} <= left and 3 not in left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {p.doc_id for p in pieces} == left


def test_stages_take_empty_tables(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(data_root() / "odd")).isEmpty(), name
