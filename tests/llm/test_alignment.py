"""Token alignment against comparing every token with every other."""

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from kilowave.llm import alignment
from kilowave.llm.tokens import byte_bpe_path, byte_characters
from tests.llm.samples import odd_documents

TEXTS = ["plain words, and 12 numbers", "a  b\n\tc", "é<|endoftext|> <s> x", "中文 \U0001f600 ok", "a ▁ b", " lead", "plain words"]


def encoders():
    folder = os.path.dirname(byte_bpe_path())
    first = Tokenizer.from_file(byte_bpe_path())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = byte_characters()

    def tokens_a(text):
        return [(i, bytes(known[c] for c in first.id_to_token(i))) for i in first.encode(" " + text).ids]

    def tokens_b(text):
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return tokens_a, tokens_b


def ranges(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def plain_alignment(text, tokens_a, tokens_b):
    """Numbers of tokens, the groups' text, and the linked ids."""
    a, b = (tokens_a(text), tokens_b(text)) if text else ([], [])
    if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
        return 0, 0, "", []
    a, b = list(ranges(a)), list(ranges(b))
    groups, start = [], 0
    for cut in sorted({end for *_, end in a} & {end for *_, end in b}):
        groups.append("|".join(",".join(str(i) for i, low, high in side if start <= low and high <= cut) for side in (a, b)))
        start = cut
    links = [(i, j) for i, low, high in a for j, other_low, other_high in b if low < other_high and other_low < high]
    return len(a), len(b), ";".join(groups), links


def test_equals_comparing_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 40)  # many blocks
    path_b = os.path.join(os.path.dirname(byte_bpe_path()), "piece_bpe_32k.model")
    texts = [None, "", *TEXTS, *TEXTS[:3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = alignment.align_texts(docs, byte_bpe_path(), path_b)
    sums = alignment.link_strengths(aligned)
    got = {r["doc_id"]: r for r in aligned.where("place IS NOT NULL").join(sums, ["block", "place"]).collect()}

    plain = [plain_alignment(t, *encoders()) for t in texts]
    counts = Counter(pair for *_, links in plain for pair in set(links))
    highest = {i: max(n for (a, _), n in counts.items() if a == i) for i, _ in counts}
    assert sum(bool(links) for *_, links in plain) >= 8
    for k, (n_a, n_b, groups, links) in enumerate(plain):
        r = got[k]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (n_a, n_b, groups, len(links))
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert r["count_sum"] == sum(counts[x] for x in links)
        assert r["n_best"] == sum(counts[x] == highest[x[0]] for x in links)


def test_odd_documents(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    rows = alignment.document_alignments(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] for r in rows), key=str) == sorted([*range(14), None], key=str)
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] for r in rows)
    odd_documents(spark).limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert alignment.document_alignments(spark, f"{tmp_path}/empty").collect() == []
