"""Periodic runs, vector search and token alignment on made-up rows, against plain Python versions."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from salesmart.llm import periodic_runs, token_alignment, training_order, vector_search

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def all_runs(words):
    """Every maximal run, by comparing all words at every lag."""
    found, n = {}, len(words)
    for lag in range(1, n // 3 + 1):
        i = 0
        while i + lag < n:
            j = i
            while j + lag < n and words[j] == words[j + lag]:
                j += 1
            if j + lag - i >= max(24, 3 * lag):
                found.setdefault((i, j + lag), lag)
            i = max(i + 1, j)
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


def looping_texts():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "A a " * 40, "x y z " * 8 + "x y", "x y z " * 8 + "q " + "x y z " * 8]
    for _ in range(60):
        words = []
        while len(words) < 150:
            part = [f"w{x}" for x in rng.integers(0, rng.integers(2, 9), rng.integers(1, 14))]
            words += part * int(rng.integers(1, 9))
        texts.append("\t".join(words) + " \n")
    texts.append(" ".join(f"v{i % 700}" for i in range(2500)) + " é" * 30)
    return [*texts, texts[-1]]


def test_runs_match_all_lags(spark):
    texts = looping_texts()
    docs = spark.createDataFrame(
        [(None if i == 9 else i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, row int"
    )
    got = periodic_runs.periodic_runs(docs.repartition(3)).collect()
    want = Counter()
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[None if i == 9 else i, len(words), tuple(runs), kept] += 1
    assert sum(bool(runs) for _, _, runs, _ in want) > 40
    assert Counter((r.row.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == want


def test_strongest_run_and_digests(spark):
    text = "a b " * 12 + "c " * 24 + "end"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(periodic_runs.run_digests(docs).collect())
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(one) == (1, 2, 24, 24, 1, 24000, digest("0,24,2\n24,24,1\n"), digest("a b c end"))
    assert tuple(none) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_no_texts_to_scan_or_align(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(none).count() == 0
    assert aligned(none)[0] == []


def test_best_vectors_match_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_VECTORS", (150, 150))
    monkeypatch.setattr(vector_search, "BAND_QUERIES", 7)
    rng = np.random.default_rng(8)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 6)]) for i in range(500)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(2000, [5]), (2001, []), (2001, []), (7, [1, 1, 1, 1, 1, 1])]
    odd = [(None, [1, 2]), (3000, None), (3001, [1, None])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<int>")
    got = vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0 or vec_id >= 2000"), 5)
    dense = np.array([v + [0] * (6 - len(v)) for _, v in rows])
    want = []
    for query, vector in {(i, tuple(v)) for i, v in rows if i % 50 == 0 or i >= 2000}:
        scores = dense[:, : len(vector)] @ np.array(vector, dtype=int)
        best = sorted((-int(s), i) for s, (i, _) in zip(scores, rows, strict=True) if i != query)[:5]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vector_search.top_matches(vectors.where("false"), vectors).count() == 0
    assert vector_search.top_matches(vectors.where("vec_id = 1"), vectors.where("vec_id = 1")).count() == 0


def test_blocks_below_the_bound_are_skipped():
    """Vectors in tight groups: most blocks can't hold a match and aren't scored."""
    rng = np.random.default_rng(2)
    centres = np.eye(16)[np.arange(4096) % 16] * 200
    vectors = np.floor(centres + rng.integers(-5, 5, centres.shape))
    ids = np.arange(4096)
    (who, what, score), share = vector_search.best_of(vectors[:32], ids[:32], vectors, ids, 5)
    scores = vectors[:32] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :5]
    assert (what.reshape(32, 5) == best).all()
    assert share < 0.2


def test_components_are_scaled_down_to_integers(spark):
    rows = [(1, [0.5, -0.001]), (2, [float("nan")]), (3, [float("inf")]), (4, [None]), (5, None), (6, []), (7, [1e30])]
    got = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.vector for r in got} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: [], 7: None}


def aligned(docs):
    ranks = training_order.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        documents, pairs = token_alignment.align_tokens(docs, ranks, file.read())
    return sorted(map(tuple, documents.collect()), key=str), {(r.a, r.b): r["count"] for r in pairs.collect()}


def walked(texts):
    """The same from walking over both token lists of each text side by side."""
    a_side = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    ranks = training_order.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    a_bytes = {i: token for token, i in ranks.items()}

    def piece(i):
        name = b_side.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_side.is_byte(i) else name.replace("▁", " ").encode()

    docs = []
    for doc_id, text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(map(piece, b)) != (" " + text if text else "").encode():
            a = b = []
        groups, left, right, x, y = [], [], [], 0, 0
        a_left, b_left = list(a), list(b)
        while a_left or b_left:
            if x <= y:
                left.append(a_left.pop(0))
                x += len(a_bytes[left[-1]])
            else:
                right.append(b_left.pop(0))
                y += len(piece(right[-1]))
            if x == y:
                groups.append((left, right))
                left, right = [], []
        docs.append((doc_id, a, b, groups, [(p, q) for g, h in groups for p in g for q in h]))
    counts = Counter(pair for *_, links in docs for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = []
    for doc_id, a, b, groups, links in docs:
        printed = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        digest = hashlib.sha256(printed.encode()).hexdigest() if groups else ""
        best = sum(counts[p] == most[p[0]] for p in links)
        rows.append((doc_id, len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), digest))
    return sorted(rows, key=str), dict(counts)


def test_alignment_matches_walking_both_sides(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 3000)
    texts = [
        None, "", " ", "a", "  two  spaces ", "line\nbreak\r\n\ttab", "<|endoftext|> and </s> <0x41> ▁", "日本語のテキスト 🙂🙂", "naïve café — “quotes”",
        "=" * 700, "-=" * 300 + "x", "\x00\x01 control", "Ünïcödé" * 40, "é combined", "word " * 2000,
    ]
    rng = np.random.default_rng(4)
    letters = list("abcdefghij etaoin ,.\n")
    texts += ["".join(rng.choice(letters, 300)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[20]), (3, texts[20])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, chunk int").repartition(3)
    got, want = aligned(docs), walked(rows)
    assert got == want
    monkeypatch.setattr(token_alignment, "MOST_LINKS", 0)
    assert aligned(docs) == want
