"""Every document operator and pipeline stage on odd rows and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kilowave.llm import (language, line_dedup, mixing, packing, personal_data, secret_scan,
                          shingle_join, tokens)
from kilowave.llm.crf import fit
from kilowave.session import checkpoint_root
from tests.llm.samples import odd_documents

#: Each with whether it answers rows without an id.
OPERATORS = {
    "mix": (mixing.mix, False),
    "language": (lambda d: language.identify_language(d, language.train(d)), True),
    "personal_data": (lambda d: personal_data.find_personal_data(
        d, fit(*personal_data.labelled_examples(40))), False),
    "near_duplicates": (shingle_join.shingle_components, False),
    "lines": (line_dedup.remove_repeated_lines, False),
    "tokens": (lambda d: tokens.count_tokens(d, tokens.byte_bpe_path()), True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_answer_per_document(spark, name):
    operator, without_id = OPERATORS[name]
    docs = odd_documents(spark)
    got = sorted((r["doc_id"] for r in operator(docs).collect()), key=str)
    want = sorted((r["doc_id"] for r in docs.collect() if without_id or r["doc_id"] is not None), key=str)
    assert got == want
    assert operator(docs.limit(0)).collect() == []


def test_every_document_is_packed(spark):
    docs = odd_documents(spark)
    pieces = packing.pack(docs, tokens.byte_bpe_path())
    assert pieces.select("doc_id").distinct().count() == docs.where("doc_id IS NOT NULL").count()
    assert packing.pack(docs.limit(0), tokens.byte_bpe_path()).collect() == []


def test_secrets_of_odd_texts(spark):
    model = secret_scan.train(secret_scan.labelled_findings(spark, 600))
    assert secret_scan.scan_secrets(odd_documents(spark), model).collect() == []
    assert secret_scan.scan_secrets(odd_documents(spark).limit(0), model).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_columns(spark, name, stage):
    docs = odd_documents(spark)
    for rows in (docs, docs.limit(0)):
        out = stage(spark, rows, os.devnull)
        out.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.dtypes == docs.dtypes


@pytest.mark.parametrize("labelled", ["false", "text = '7'"])
def test_unlabelled_documents_stay(spark, labelled):
    docs = odd_documents(spark).withColumn("lang", F.expr(f"IF({labelled}, 'en', NULL)"))
    kept = corpus_pipeline.keep_languages(spark, docs, os.devnull).collect()
    want = [r["doc_id"] for r in docs.collect() if any(map(str.isalpha, r["text"] or ""))]
    assert sorted((r["doc_id"] for r in kept), key=str) == sorted(want, key=str)


def test_operators_leave_only_their_result(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    result = shingle_join.shingle_components(odd_documents(spark))
    left = {name for name in os.listdir(root) if name not in before and name.startswith("kilowave-")}
    assert len(left) == 1 and result.count() == 14
