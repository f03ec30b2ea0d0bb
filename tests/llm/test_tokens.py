import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kilowave.llm import packing, tokens
from tests.llm.samples import odd_documents


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_whole_text_encoding(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = odd_documents(spark).where("doc_id IS NOT NULL")
    texts = texts_of(docs)
    if name.endswith(".model"):
        ids = sentencepiece.SentencePieceProcessor(model_file=path).encode(list(texts.values()))
    else:
        ids = [e.ids for e in Tokenizer.from_file(path).encode_batch(list(texts.values()), add_special_tokens=False)]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in tokens.count_tokens(docs, path).collect()}
    assert got == {k: (len(t.encode()), len(i), len(i) > 1024) for (k, t), i in zip(texts.items(), ids)}


def test_packed_pieces_restore_every_document(spark):
    docs = odd_documents(spark).where("doc_id IS NOT NULL")
    texts, encoder = texts_of(docs), Tokenizer.from_file(tokens.byte_bpe_path())
    rows = packing.pack(docs, tokens.byte_bpe_path(), window=256).collect()
    for doc_id, text in texts.items():
        ids, at = np.array([*encoder.encode(text, add_special_tokens=False).ids, 0], dtype="<u4"), 0
        for r in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert np.array_equal(np.frombuffer(r["ids"], "<u4"), ids[r["start"]:at])
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256


def test_plan_fills_windows():
    counts = np.random.default_rng(3).poisson(40, 256)
    plan = packing.plan_tails(counts, 256, 8)
    kept = int((np.arange(256) * plan.cut_from)[1:].sum())
    assert kept >= 0.95 * 256 * plan.sequences and kept > 0.8 * (np.arange(256) * counts).sum()
