import random
import re

import numpy as np

from kilowave.llm import shingle_join
from tests.llm.samples import prose


def components(texts, percent=75):
    """Compare all pairs of texts: the smallest index that each reaches."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j in range(i):
                if x and root[i] != root[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                    root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
                    changed = True
    return root, list(map(len, sets))


def corpus():
    """A large group of copies with ever more edits, short texts, and a passage in many texts."""
    rng = random.Random(4)
    base, passage = prose(rng, 120).split(), prose(rng, 55)
    texts = [None, "", "one two", "ONE  two", "one two three", prose(rng, 300)]
    for k in range(60):
        copy = list(base)
        for _ in range(k % 8):
            copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
        texts += [" ".join(copy), f"{passage} {prose(rng, k % 30 + 2)}"]
    return texts


def test_components_equal_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    root, sizes = components(texts)
    assert len(set(root)) < len(texts) - 20
    for frequent in (shingle_join.FREQUENT, 8):  # few and most shingles pre-aggregated
        rows = shingle_join.shingle_components(docs, frequent=frequent).collect()
        assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in rows} == {
            k: (root[k], sizes[k]) for k in range(len(texts))}


def test_counts_survive_packing():
    counts = np.array([0, 1, 255, 256, 70_000, 2 ** 32 - 1])
    assert shingle_join.unpacked(shingle_join.packed(counts)).tolist() == counts.tolist()
