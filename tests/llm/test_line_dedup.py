"""Repeated lines on made-up texts, against a comparison of all pairs."""

import numpy as np

from salesmart.llm.line_dedup import LEAST_WORDS, drop_repeated_lines, repeated_lines


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up():
    rng = np.random.default_rng(1)
    pool = [[f"w{x}" for x in rng.integers(0, 5, rng.integers(1, 14))] for _ in range(12)]
    texts = []
    for i in range(60):
        lines = []
        for _ in range(rng.integers(0, 6)):
            line = list(pool[rng.integers(len(pool))])
            for _ in range(rng.integers(0, 3)):
                k = int(rng.integers(0, len(line)))
                line[k : k + int(rng.integers(0, 2))] = [f"v{x}" for x in rng.integers(0, 3, rng.integers(0, 2))]
                line = line or ["x"]
            lines.append(" ".join(line))
        texts.append((i, "\n".join(lines)))
    long = " ".join(f"long{i}" for i in range(5000))
    return [*texts, (100, None), (101, ""), (102, "\n\n  \n"), (103, long), (104, long + " more"), (105, "É a b c d e f g\n\né a b c d e f g")]


def test_dropped_lines_match_all_pairs(spark):
    texts = made_up()
    seen, want = [], {}
    for doc_id, text in texts:
        for i, line in enumerate((text or "").split("\n")):
            words = line.split()
            if words:
                near = any(
                    words == other or min(len(words), len(other)) >= LEAST_WORDS and within_one_edit(words, other)
                    for other in seen
                )
                want.setdefault(doc_id, []).extend([i] if near else [])
                if not near:
                    seen.append(words)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, line string, hash int")
    got = {r.doc_id: r.dropped for r in repeated_lines(docs.repartition(5)).collect()}
    assert got == want
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert kept == {
        i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if k not in want.get(i, [])) for i, t in texts
    }


def test_short_notices_with_one_other_word(spark):
    lines = ["All rights reserved by Acme", "All rights reserved by Ajax", "All rights are reserved by Acme", "Page one of two", "Page two of two"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in repeated_lines(docs).collect()} == {0: [], 1: [0], 2: [0], 3: [], 4: []}


def test_in_a_chain_of_edits_only_lines_near_a_kept_one_go(spark):
    words = "a b c d e f g".split()
    chain = [" ".join([w.upper() for w in words[:i]] + words[i:]) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.doc_id for r in repeated_lines(docs).collect() if r.dropped} == {1, 3, 5, 7}


def test_texts_under_one_id_or_none_are_told_apart(spark):
    rows = [(1, "only here\nthis line is on both texts"), (1, "this line is on both texts"), (None, "one\ntwo"), (None, "two"), (None, None), (2, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.text for r in drop_repeated_lines(docs).collect()]
    lines = sorted(x for t in left if t for x in t.split("\n"))
    assert len(left) == len(rows) and lines == ["one", "only here", "this line is on both texts", "two"]


def test_no_documents(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
