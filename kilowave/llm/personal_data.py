"""Personal data in texts: patterns, and a sequence model for what they miss.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  They lose some, as when a phone number runs into the card number
behind it and the two digits strings fail together.  A conditional random field
over word shapes, trained on a small labelled table, separates such
neighbours.  What it finds is added if it is valid and touches no pattern's
span.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave.llm.crf import ChainModel, fit
from kilowave.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
#: What stands before and after the at sign of an address.
MAILBOX_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
OTHER = "other"
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\S+")
AROUND = ".,;:!?\"'"
DECODED_AT_ONCE = 20_000


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = "".join(DIGIT.findall(found))
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for around each at sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        mailbox = MAILBOX_BACKWARDS.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1) if mailbox else None
        if domain:
            yield at - mailbox.end(), domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind number, start, end`` of what the patterns find, in that order."""
    found = [(0, start, end) for start, end in email_spans(text)]
    if DIGIT.search(text):
        for kind, pattern in PATTERNS.items():
            found += [(KINDS.index(kind), m.start(), m.end()) for m in pattern.finditer(text)
                      if valid(kind, m.group())]
    return found


def labelled_examples(size: int = 600, seed: int = 3) -> tuple[list[list[str]], list[list[str]]]:
    """A small labelled table of invented sentences: words and their kinds.

    Personal data stands alone or side by side among filler words, and among
    numbers and codes that are none.
    """
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    def letters(n: int) -> str:
        return "".join(rng.choice("etaoinshrdlu") for _ in range(n))

    def phone() -> str:
        return rng.choice((f"+{rng.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}",
                           f"({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(11)}",
                           f"+{digits(2)} {digits(3)} {digits(7)}", f"{digits(3)}-{digits(3)}-{digits(4)}"))

    def card() -> str:
        return rng.choice((f"4{digits(15)}", f"5{digits(15)}", " ".join(digits(4) for _ in range(4)),
                           "-".join(digits(4) for _ in range(4))))

    makers = {
        "phone": phone, "card": card,
        "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
        "email": lambda: f"{letters(6)}.{digits(2)}@{letters(5)}{digits(1)}.{letters(6)}.com",
        OTHER: lambda: rng.choice((
            f"{rng.randint(1, 9)}.{rng.randint(0, 9)}", f"{digits(2)}:{digits(2)}", digits(rng.randint(1, 6)),
            f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}", f"${digits(3)}.{digits(2)}", f"@{letters(6)}",
            f"{letters(5)}={rng.getrandbits(72):x}", f"{rng.getrandbits(160):x}",
            f"KEY{rng.getrandbits(60):X}", f"{rng.randint(1, 9)}.")),
    }
    sentences, tags = [], []
    for _ in range(size):
        words, kinds = [], []
        for _ in range(rng.randint(1, 4)):
            kind = rng.choice((*KINDS, OTHER))
            made = makers[kind]().split(" ")
            if rng.random() < 0.2:
                made[-1] += rng.choice(".,;")
            words, kinds = words + made, kinds + [kind] * len(made)
            if kinds[-1] == OTHER or rng.random() < 0.6:
                filler = [letters(rng.randint(2, 9)) for _ in range(rng.randint(1, 3))]
                words, kinds = words + filler, kinds + [OTHER] * len(filler)
        sentences.append(words)
        tags.append(kinds)
    return sentences, tags


def passages_of(text: str) -> Iterator[list[tuple[str, int]]]:
    """Runs of words, with their starts, that all hold a digit or an at sign."""
    run: list[tuple[str, int]] = []
    for word in WORD.finditer(text):
        if "@" in word.group() or DIGIT.search(word.group()):
            run.append((word.group(), word.start()))
        elif run:
            yield run
            run = []
    if run:
        yield run


def padded_groups(lengths: list[int], most: int = DECODED_AT_ONCE) -> Iterator[list[int]]:
    """Places of similar lengths together, up to ``most`` words with padding; a
    longer passage comes alone."""
    group: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if group and (len(group) + 1) * lengths[i] > most:
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def model_spans(texts: list[str], model: ChainModel) -> list[list[tuple[int, int, int]]]:
    """What the sequence model finds in each text; passages are decoded together.

    Words without a digit or an at sign are never personal data here, so each
    passage between them can be decoded on its own.
    """
    passages, owners = [], []
    for k, text in enumerate(texts):
        if "@" in text or DIGIT.search(text):
            passages += passages_of(text)
            owners += [k] * (len(passages) - len(owners))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for group in padded_groups([len(p) for p in passages]):
        for i, tags in zip(group, model.decode([[w for w, _ in passages[i]] for i in group])):
            text, words, start = texts[owners[i]], passages[i], 0
            for end in range(1, len(tags) + 1):
                # Cards, addresses and mails of one kind side by side are separate.
                if end < len(tags) and tags[end] == tags[start] and not complete(
                        tags[start], text[words[start][1]:words[end - 1][1] + len(words[end - 1][0])]):
                    continue
                if tags[start] != OTHER:
                    first, last = words[start][1], words[end - 1][1] + len(words[end - 1][0])
                    while first < last and text[last - 1] in AROUND:
                        last -= 1
                    while first < last and text[first] in AROUND:
                        first += 1
                    found[owners[i]].append((KINDS.index(tags[start]), first, last))
                start = end
    return found


def complete(kind: str, found: str) -> bool:
    """Whether a further word of the same kind starts the next item."""
    digits = len(DIGIT.findall(found))
    return kind in ("email", "ip") or digits >= (16 if kind == "card" else 10)


def acceptable(k: int, found: str) -> bool:
    kind = KINDS[k]
    if kind == "email":
        return list(email_spans(found)) == [(0, len(found))]
    return valid(kind, found) and (kind != "ip" or PATTERNS[kind].fullmatch(found) is not None)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)


def find_personal_data(docs: DataFrame, model: ChainModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, by code points.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` describe what the
    patterns find, ``spans`` lists that and what the model adds, as
    ``kind:start:end``.  Null and empty texts have none; repeated rows are each
    answered; rows without an id are left out.  An empty table gives an empty
    result.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for doc_id, text, more in zip(batch["doc_id"].tolist(), texts, model_spans(texts, model)):
                base = pattern_spans(text)
                added = [s for s in more if acceptable(s[0], text[s[1]:s[2]])
                         and all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
                kinds = [k for k, _, _ in base]
                rows.append((doc_id, *(kinds.count(k) for k in range(len(KINDS))),
                             hashlib.sha256(joined(base).encode()).hexdigest(),
                             joined(sorted(base + added))))
            yield pd.DataFrame(rows, columns=["doc_id", *counts, "base_sha256", "spans"])

    schema = f"doc_id bigint, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string"
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.coalesce(text_col, F.lit("")).alias("text")).where("doc_id IS NOT NULL").mapInPandas(
        scan, schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_table(spark, source_dir, "documents"), fit(*labelled_examples()))
