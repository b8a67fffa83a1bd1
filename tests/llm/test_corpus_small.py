"""Corpus operators on small made-up rows, against plain Python versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import decontaminate, jobs, mixing, near_dedup, sharding, training_order

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans int, row string"


def frame(spark, texts, sources=None):
    """Documents with two columns whose names the operators use themselves."""
    rows = [
        (i, t, "en", sources[k] if sources else f"s{k % 3}", len(t or ""), 1, "x") for k, (i, t) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, vocabulary=400):
    return [f"w{x}" for x in rng.integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two three"), (6, "w1 " * 3000)]
    base = words(rng, 120)
    for i in range(40):
        copy = list(base)
        for k in rng.integers(0, 120, i // 4):
            copy[k] = f"x{i}-{k}"
        out.append((100 + i, " ".join(copy)))
    out += [(200 + i, " ".join(words(rng, 80))) for i in range(30)]
    out += [(300, out[-1][1]), (301, out[-1][1].upper()), (None, out[-1][1]), (200, out[-30][1])]
    return out


def shingles(text, n):
    w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_match_all_pairs(spark, texts, n):
    got = near_dedup.near_duplicates(frame(spark, texts), words=n).collect()
    sets = [shingles(t, n) for _, t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(texts):
        groups[root(i)].append(doc_id)
    want = Counter()
    for i, (doc_id, _) in enumerate(texts):
        low = min((x for x in groups[root(i)] if x is not None), default=None)
        want[doc_id, len(sets[i]), low, doc_id == low] += 1
    found = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got)
    assert {k: v for k, v in found.items() if k[0] is not None} == {k: v for k, v in want.items() if k[0] is not None}
    assert sum(found.values()) == len(texts)


def test_one_id_on_two_texts_and_missing_ids(spark):
    """Rows 11 and 21 are 71 % similar; the second text under 11 is close to 21."""
    base = [f"w{i}" for i in range(60)]
    other = base[:-9] + [f"x{i}" for i in range(9)]
    near = other[:-1] + ["end"]
    texts = [(11, " ".join(base)), (11, " ".join(near)), (21, " ".join(other)), (None, "a b c d e f g"), (None, " ".join(base[20:]))]
    docs = frame(spark, texts)
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert got == {(11, 56, 11): 2, (21, 56, 11): 1, (None, 3, None): 1, (None, 36, None): 1}
    left = near_dedup.without_near_duplicates(docs).collect()
    assert sorted(r.text for r in left) == sorted(t for i, t in texts if i != 21)
    alone = near_dedup.near_duplicates(docs.where(f"text <> '{texts[1][1]}'")).collect()
    assert {r.component_id for r in alone if r.doc_id == 21} == {21}


def test_block_by_block_comparison_finds_the_same(spark, texts, monkeypatch):
    docs = frame(spark, texts)
    whole = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == whole


def brute_hits(text, items, size=10):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    w, hit, found = cut(text), set(), set()
    for name, item in items:
        x = cut(item)
        n = min(size, len(x))
        windows = {tuple(x[i : i + n]) for i in range(len(x) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def quoted():
    rng = np.random.default_rng(5)
    items = [(i, " ".join(words(rng, int(n), 6))) for i, n in enumerate(rng.integers(1, 30, 25))]
    items += [(50, None), (51, ""), (52, "Ünï çode"), (53, items[0][1]), (9, "a b, c; D-e f g h i j k")]
    texts = [(i, " ".join(words(rng, 60, 7))) for i in range(40)]
    texts += [(90, None), (91, ""), (92, "x ünï  ÇODE y"), (93, "see: A b c d e (f) g h i j! K l"), (94, "nothing here")]
    return items, texts


@pytest.mark.parametrize("block", [200_000, 40])
def test_contamination_matches_window_search(spark, quoted, block, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    items, texts = quoted
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(frame(spark, texts), table).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: brute_hits(t, items) for i, t in texts}


def test_removed_passages_leave_no_window(spark):
    item = "the quick brown fox jumps over the lazy dog and runs away"
    filler = " ".join(f"f{i}" for i in range(40))
    texts = [(1, f"{filler}, The QUICK brown fox jumps over the lazy dog and -- {filler}"), (2, filler), (3, item), (4, None)]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in decontaminate.remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert set(got) == {1, 2, 4}
    assert got[1].text == f"{filler},  -- {filler}" and got[1].n_chars == len(got[1].text)
    assert got[2].text == filler and got[2].asDict().keys() == dict.fromkeys(docs.columns).keys()


def test_passages_of_items_without_id_are_found(spark):
    passage = "a b c d e f g h i j k l"
    table = spark.createDataFrame([(None, passage), (1, None)], "item_id long, text string")
    docs = frame(spark, [(1, f"x {passage} y" + " z" * 20), (2, "x y z")])
    got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in decontaminate.contamination(docs, table).collect()}
    assert got == {1: (12, 0, True), 2: (0, 0, False)}
    assert "a b c" not in decontaminate.remove_passages(docs, table).where("doc_id = 1").first().text


def test_no_items_and_no_documents(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.contaminated for r in decontaminate.contamination(frame(spark, texts), none).collect())
    empty = frame(spark, texts).limit(0)
    assert decontaminate.contamination(empty, none).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
    assert mixing.mix_sources(empty, [5.0, 2.0, 1.0]).count() == 0
    assert sharding.assign_shards(empty, sharding.even_tree()).count() == 0


def test_shards_grow_only_into_the_new_one(spark):
    docs = frame(spark, [(i, "é" * (i % 7)) for i in range(20_000)] + [(None, None), (5, "again")])
    rows = sharding.assign_shards(docs, sharding.even_tree(16)).collect()
    assert len(rows) == 20_002
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    slots, counts = defaultdict(list), Counter(r.grown_shard for r in rows)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(n - 20_002 / 17) < 200 for n in counts.values())
    assert next(r for r in rows if r.doc_id == 8).size == 3


def test_a_changed_weight_moves_rows_only_along_its_subtree(spark):
    tree = sharding.even_tree(16)
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in tree]
    ids = spark.range(20_000).select(
        sharding.shard_of(sharding.F.col("id"), tree).alias("a"), sharding.shard_of(sharding.F.col("id"), heavier).alias("b")
    )
    moved = [(r.a, r.b) for r in ids.where("a <> b").collect()]
    assert moved
    # Shard 5 is in the rack of 4..7 and the region of 0..7: no row leaves those for outside.
    assert not any(a < 8 <= b for a, b in moved)
    assert not any(a // 4 == b // 4 and b != 5 for a, b in moved)


def targets(sizes, weights, repeats=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > repeats * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: repeats * sizes[s] for s in over}


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(9)
    sources = [["b", "a", "é", None, "tiny"][k] for k in rng.choice(5, 3000, p=[0.5, 0.2, 0.2, 0.09, 0.01])]
    texts = [(i, " ".join(["w"] * int(n))) for i, n in enumerate(rng.integers(0, 200, 2999))] + [(5000, None)]
    docs = frame(spark, texts, sources)
    rows = mixing.mix_sources(docs, [5.0, 2.0, 1.0]).collect()
    assert len(rows) == 3000
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = targets(sizes, [5, 2, 1])
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * want[r.source]
    for s in sizes:
        assert abs(taken[s] - want[s]) < 4 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(docs.repartition(7), [5.0, 2.0, 1.0]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    copies = mixing.mixed_documents(docs, [5.0, 2.0, 1.0])
    assert copies.columns == docs.columns
    assert abs(copies.count() - sum(r.taken / r.size for r in rows if r.size)) < 60


def test_small_sources_get_their_share(spark):
    """Forty sources of 20 to 59 words beside one of 40,000."""
    texts = [(i, "w " * 20 + "w " * (i % 40)) for i in range(40)] + [(100 + i, "w " * 100) for i in range(400)]
    docs = frame(spark, texts, [f"small{i:02}" for i in range(40)] + ["hot"] * 400)
    rows = mixing.mix_sources(docs, [1.0]).collect()
    small = [r for r in rows if r.source != "hot"]
    assert all(abs(r.taken - r.target) < 0.2 * r.target for r in small)
    assert abs(sum(r.taken for r in rows) - sum(r.size for r in rows)) < 4 * mixing.BLOCK_WORDS
    kept = {r.source for r in mixing.mixed_documents(docs, [1.0]).select("source").distinct().collect()}
    assert len(kept) == 41


def test_a_source_of_one_document_stays_in_the_mix(spark):
    texts = [(1, "w " * 900)] + [(100 + i, "w " * 100) for i in range(20)]
    docs = frame(spark, texts, ["one"] + ["other"] * 20)
    rows = mixing.mix_sources(docs, [1.0, 8.0]).collect()
    assert next(r for r in rows if r.source == "one").target < 450
    kept = mixing.mixed_documents(docs, [1.0, 8.0])
    assert kept.where("source = 'one'").count() == 1


def test_permutation_is_one():
    for size in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.permute(np.arange(size), size, 4)) == list(range(size))


def test_no_documents_make_no_shards(spark, texts, tmp_path):
    ranks = training_order.read_ranks(os.path.join(jobs.TOKENIZER_DIR, jobs.RANK_FILE))
    layout = training_order.write_training_order(frame(spark, texts).limit(0), str(tmp_path / "none"), ranks)
    index = training_order.read_index(spark, str(tmp_path / "none"), layout)
    assert index.collect() == [] and index.columns[0] == "slot"


def test_wide_ids_and_short_sequences_are_refused(spark, tmp_path):
    docs = spark.createDataFrame([(0, "a"), (1 << 50, "b")], "doc_id long, text string")
    with pytest.raises(ValueError):
        training_order.write_training_order(docs, str(tmp_path / "wide"), {}, length=16)


def test_token_shards_round_trip(spark, texts, tmp_path):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = training_order.read_ranks(os.path.join(jobs.TOKENIZER_DIR, jobs.RANK_FILE))
    texts = texts + [(400, "a  b \n\n c   \t d"), (401, "it's  1234 x  y "), (402, "\n\n\n")]
    folder = str(tmp_path / "shards")
    layout = training_order.write_training_order(frame(spark, texts), folder, ranks, length=64)
    index = sorted(training_order.read_index(spark, folder, layout).collect())
    assert [r.slot for r in index] == list(range(len(index)))
    files = {}
    for path, _, names in os.walk(folder):
        for name in names:
            if name.startswith("part-"):
                files[int(path.rpartition("shard=")[2])] = open(os.path.join(path, name), "rb").read()
    whole = tiktoken.Encoding("all", pat_str=training_order.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = defaultdict(dict)
    for r in index:
        record = files[r.shard][r.position * layout.stride : (r.position + 1) * layout.stride]
        ids = np.frombuffer(record[16:-1], "<u2")
        assert int.from_bytes(record[8:12]) == r.piece and set(ids[r.n_tokens :]) <= {50256}
        found[r.doc_id][r.piece] = list(ids[: r.n_tokens])
    for doc_id, text in texts:
        if doc_id is not None:
            pieces = found[doc_id]
            assert sum((pieces[i] for i in range(len(pieces))), []) == [*whole.encode_ordinary(text or ""), 50256]
    assert sum(r.doc_id == 200 for r in index) == 2 * len(found[200])
