import re

from kilowave.llm import personal_data
from kilowave.llm.crf import fit

# Invented addresses and numbers.
TEXTS = [
    "write to a.b@c-d.example.org, or a@b or @c.de or x@y.z@w.v", "1.2.3.4.5.6.7.8 and 999.1.1.1 1.2.3",
    "4111 1111 1111 1111 and 4111111111111112", "call +1 (555) 010-9999 now, not +12",
    "at 4465758382889437 4465758382889437", "+1 555 010 9999 4111111111111111 é@é.fr",
]


def plain_spans(text):
    """The patterns as they are written, applied from left to right."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(k, m.start(), m.end()) for k, kind in enumerate(personal_data.KINDS)
            for m in re.finditer(patterns[kind], text) if personal_data.valid(kind, m.group())]


def test_patterns_equal_plain_search():
    for text in [*TEXTS, "@".join(TEXTS), ".".join(TEXTS)]:
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_model_adds_neighbouring_cards(spark):
    model = fit(*personal_data.labelled_examples())
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert rows[4]["n_card"] == 0 and rows[4]["spans"] == "card:3:19,card:20:36"
    for k, text in enumerate(TEXTS):
        base = [f"{personal_data.KINDS[i]}:{a}:{b}" for i, a, b in plain_spans(text)]
        assert set(base) <= set(rows[k]["spans"].split(","))


def test_passages_are_decoded_in_bounded_groups():
    lengths = [3, 50, 1, 900, 2, 2]
    groups = list(personal_data.padded_groups(lengths, most=100))
    assert sorted(i for g in groups for i in g) == list(range(6))
    assert all(len(g) == 1 or len(g) * max(lengths[i] for i in g) <= 100 for g in groups)
