"""Small invented corpora for the tests of this folder."""

import random

SYLLABLES = {"en": "th er ing ou sh wh ly ed".split(), "de": "sch ung eit ich pf ei ver zu".split(),
             "fr": "eau oi qu aux é è tion ç".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns named like those that operators use inside.
CLASHING = "name string, token long, copies int, removed_lines long, found string, place int, size long, doc string"


def prose(rng, words, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, count=60, seed=1):
    """Plain prose in three languages from three sources."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        lang = ("en", "de", "fr")[k % 3]
        text = prose(rng, rng.randint(30, 200), lang)
        rows.append((k, text, lang, f"site{k % 4 // 2 + k % 2}", len(text)))
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty, blank, wordless and very long texts,
    repeated texts, and extra columns."""
    rng = random.Random(2)
    same = prose(rng, 80)
    texts = [None, "", " \t\n", "\n\n\n", "7", "...", "word", same, same, same + "\n" + same,
             "é" * 300_000, "12 " * 50_000, prose(rng, 60_000), "a\x00b \U0001f600 <|endoftext|> x"]
    rows = [(k, t, None if k % 3 == 0 else "en", None if k % 4 == 0 else "site", None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no id here", None, None, None)], SCHEMA)
    names = [c.split() for c in CLASHING.split(", ")]
    return docs.selectExpr("*", *[f"cast(null AS {kind}) AS {name}" for name, kind in names])
