"""Tests for the corpus pipeline stages. All texts and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cubeyard.llm import word_memo
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean, duplicated, passage, prefix, suffix, pii_prefix = (
        make_random_text(60 + n, n) for n in range(6)
    )
    texts = [
        clean,
        "too short",
        duplicated,
        duplicated.capitalize() + " ",
        f"{prefix}.{passage}",
        f"{passage},{suffix}",
        f"{pii_prefix} jo@mail.example.org",
        f"{passage[:300]};only a stub stays",
    ]
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_buffer(
        word_memo.read_tokenizer_file(None, "byte_bpe_50k.json")
    )
    token_ids_by_doc = {}
    for piece in pieces:
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {
        0: clean,
        2: duplicated,
        4: texts[4],
        5: f",{suffix}",
        6: f"{pii_prefix} [EMAIL]",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_handle_edge_cases_and_empty_input(
    spark, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, make_random_text(80, 1))] * 2,
        (20, f"{make_random_text(80, 2)} 192.0.2.1"),
    ]
    docs_df = make_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = add_conflicting_columns(
        docs_df, "kept", "spans", "fingerprint", "start", "had_text"
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert get_physical_plan(result_df).count(") ArrowEvalPython") <= 1
    result_rows = result_df.collect()
    assert 20 in [row.doc_id for row in result_rows]
    assert all(
        row.kept == "mine" and (row.text is None or row.n_chars == len(row.text))
        for row in result_rows
    )
    assert stage(spark, docs_df.limit(0), "").collect() == []


def test_packing_handles_edge_cases_and_pipeline_handles_empty_input(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice")] * 2]
    pieces_df = corpus_pipeline.pack_sequences(
        spark, add_conflicting_columns(make_docs_df(spark, rows), "start"), ""
    )
    assert pieces_df.filter("start = 0").count() == len(rows)
    make_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
