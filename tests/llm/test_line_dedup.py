import random

from kilowave.llm.line_dedup import remove_repeated_lines


def without_copies(texts, fewest_words):
    """Try every stretch of lines: what an earlier place holds already goes."""
    docs = [[line for line in text.split("\n")] for text in texts]
    seen, gone = {}, set()
    for d, lines in enumerate(docs):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line.split()) for line in run) >= fewest_words:
                    first = seen.setdefault(run, (d, start, end))
                    if first != (d, start, end):
                        gone |= {(d, k) for k in range(max(start, first[2]) if first[0] == d else start, end)}
    return ["\n".join(line for k, line in enumerate(lines) if (d, k) not in gone) for d, lines in enumerate(docs)]


def test_equals_trying_every_run(spark):
    rng = random.Random(6)
    lines = [" ".join(f"w{k}x{j}" for j in range(rng.randint(1, 9))) for k in range(14)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(40)]
    run = "\n".join(lines[:9])
    texts += [run, "before\n" + run + "\nafter", run + "\n" + run]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for fewest in (6, 15):
        got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs, fewest).collect()}
        assert [got[k] for k in range(len(texts))] == without_copies(texts, fewest)


def test_short_last_line_of_a_run_goes_too(spark):
    long = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, f"a\n{long}\nend"), (2, f"b\n{long}\n\nend"), (3, "end")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(docs).collect()}
    assert got[1] == (f"a\n{long}\nend", 0) and got[3] == ("end", 0)
    assert got[2][0].split() == ["b"]
