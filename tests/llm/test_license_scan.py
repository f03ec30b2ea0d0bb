import re

import pytest

from kilowave.llm import license_scan
from kilowave.llm.license_rules import NAMES, PHRASES, WORDINGS, rows
from tests.llm.samples import odd_documents

TEXTS = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "the GNU Lesser General Public License v2.1 or later": "lgpl-2.1-or-later",
    "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "a general of the public took a licence in Boston": "",
    "under the mit license under the MIT license cc by nc cc by nc": "cc-by-nc,mit",
    None: "", "": "", "... !": "",
}


def plain_places(text):
    """Try each phrase at each word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_labels_and_places(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for k, (text, labels) in enumerate(TEXTS.items()):
        assert ",".join(sorted({f["label"] for f in got[k]["found"]})) == labels, text
        certain = sorted((f["start"], f["label"]) for f in got[k]["found"] if f["phrase"])
        assert (got[k]["n_words"], certain) == plain_places(text)


@pytest.mark.parametrize("table", [NAMES, WORDINGS])
def test_every_rule_is_reached_by_its_keyword(table):
    """A keyword that a rule's pattern does not name would hide the rule."""
    for label, word, pattern in rows(table):
        certain = re.sub(r"\((?:[^()]|\([^()]*\))*\)\?", "", pattern)  # without what may be absent
        assert re.search(rf"\b{word}\b", certain), (label, word)


def test_odd_documents(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    got = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == 15 and all(r["labels"] == "" and r["score"] == 0 and r["first_word"] is None for r in got)
    assert license_scan.scan_licenses(odd_documents(spark).limit(0)).collect() == []
