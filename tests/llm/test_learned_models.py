"""Learned operators on made-up documents: held-out accuracy, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import quality_model, quality_rules, toxicity, url_filter
from salesmart.llm.text_statistics import repeated_words, with_counts

HELD_OUT = "doc_id % 4 = 0"


@pytest.fixture(scope="module")
def corpus(spark):
    """900 invented texts: a third shouts symbols (quality 0), a third insults with invented words (toxic 1)."""
    rng = np.random.default_rng(2)
    docs, labels = [], []
    for i in range(900):
        words = [f"word{x}" for x in rng.integers(0, 500, rng.integers(30, 90))]
        if i % 3 == 0:
            words = [w.upper() + "$$#" for w in words]
        if i % 3 == 1:
            for k in rng.integers(0, len(words), 4):
                words[k] = f"grumf{rng.integers(0, 5)}"
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 3 != 0), int(i % 3 == 1)))
    docs += [(9000, None, "x"), (9001, "", "x"), (None, "word1 word2", "x"), (5, docs[5][1], "x")]
    labels += [(9001, None, None), (5, 1, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, label string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


@pytest.mark.parametrize("score, kind", [(quality_model.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_scores_hold_on_unseen_documents(corpus, score, kind):
    docs, labels = corpus
    rows = score(docs, labels, F.expr(HELD_OUT)).collect()
    assert len(rows) == 904 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    want = {r.doc_id: r[kind] for r in labels.collect()}
    unseen = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 9000]
    assert np.mean([r.predicted == want[r.doc_id] for r in unseen]) > 0.95


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    words = [f"w{i}".encode() for i in range(30)]
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 40, rng.integers(1, 12))) for _ in range(700)]
    examples = [(i, i % 2, toxicity.Counter(toxicity.words_of(t))) for i, t in enumerate(texts)]
    index = toxicity.build_index(examples, words, rng.uniform(1, 5, 30))
    vectors = [index.vector(t) for t in texts]
    dense = np.zeros((len(texts), 30))
    for row, (at, weights) in zip(dense, vectors, strict=True):
        row[at] = weights
    for i in range(0, 700, 23):
        if len(vectors[i][0]):
            best, cosines = index.nearest(*vectors[i])
            every = np.sort((dense @ dense[i])[[x for x in index.ids]])[::-1]
            assert np.allclose(cosines, every[: len(cosines)])


def test_rare_words_of_the_examples_count(spark):
    """Every insult (all made up) is in about six of 450 examples."""
    rng = np.random.default_rng(6)
    docs, labels = [], []
    for i in range(600):
        words = [f"word{x}" for x in rng.integers(0, 500, 40)]
        if i % 3 == 1:
            words[::8] = [f"grumf{x}" for x in rng.integers(0, 120, 5)]
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 1)))
    found = toxicity.score_toxicity(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        F.expr(HELD_OUT),
    )
    rows = found.where("held_out").collect()
    assert all(r.evidence for r in rows)
    assert np.mean([r.predicted == (r.doc_id % 3 == 1) for r in rows]) > 0.9


def test_good_documents_keep_their_columns(corpus):
    docs, labels = corpus
    kept = quality_model.good_documents(docs, labels)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sum(i is not None and i < 900 and i % 3 == 0 for i in ids) < 10 and len(ids) > 580


def test_decision_list_and_repeated_words(corpus):
    docs, labels = corpus
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert rows[9000].base_failed and rows[9000].n_words == 0 and not rows[9001].kept
    kept = [(i % 3 != 0) == rows[i].kept for i in range(900)]
    assert np.mean(kept) > 0.97
    run = "a b c d e f g h i j"
    texts = [(1, f"{run} x {run}"), (2, "z " * 30), (3, f"{run} {run[:-2]}"), (4, "a b c d e f g h"), (5, f"{run} x y\n{run} x y\n\n")]
    found = repeated_words(with_counts(docs.sparkSession.createDataFrame(texts, "doc_id long, text string")))
    got = {r.doc_id: (r.n_repeat_words, r.n_dup_lines) for r in found.select("doc_id", "n_repeat_words", "n_dup_lines").collect()}

    def brute(text):
        w = text.split()
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        return len({k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 8)})

    assert got == {i: (brute(t), int(i == 5)) for i, t in texts}


def test_url_rules_and_models(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "good.net", "/en/")]
    urls = [f"https://a{i}.good.net/en/{i}" for i in range(60)] + [f"http://Spam{i}.net/buy/{i}?x" for i in range(60)]
    odd = [None, "", "no scheme", "x://", "http://Net", "https://fine.org/en/7#a", "https://spam.org/buy/7", "http://xgood.net/en/"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert all(got[i].verdict == "allow" and got[i].rule == "good.net/en/" for i in range(60))
    assert all(got[i].verdict == "block" and got[i].rule == "net/" for i in range(60, 120))
    assert [(got[120 + i].host, got[120 + i].path) for i in range(5)] == [("", "")] * 4 + [("net", "")]
    assert got[125].verdict == "allow" and got[126].verdict == "block" and got[127].rule == "net/"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_queries_and_urls_without_scheme_are_scored(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "good.net", "/")]
    urls = [f"http://a{i}.good.net/p?id={i}" for i in range(60)] + [f"http://a{i}.net/p?buy=cheap{i}" for i in range(60)]
    odd = ["http://a.org/p?id=7", "http://a.org/p?buy=cheap7", "a.org/p?buy=cheap7"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[120 + i].verdict for i in range(3)] == ["allow", "block", "block"]


def test_url_threshold_comes_from_urls_kept_out_of_training(spark):
    """Made-up scores."""
    rows = [(s / 10, "allow") for s in range(2, 9)] + [(s / 10, "block") for s in range(-9, 0)] + [(5.0, None)]
    scored = spark.createDataFrame(rows, "score double, verdict string")
    assert -0.1 < url_filter.best_threshold(scored) < 0.21
    assert url_filter.best_threshold(scored.where("verdict = 'allow'")) == 0
    assert url_filter.best_threshold(scored.limit(0)) == 0


def test_url_models_judge_new_urls(spark):
    """Made-up URLs whose kind only their path shows; the rules decide four in five."""
    rules = [url_filter.Rule("block", "bad.org", "/"), url_filter.Rule("allow", "good.org", "/")]
    kinds = [("good", "library/history"), ("bad", "casino/winmoney")]
    seen = [f"http://h{i}.{kind}.org/{path}/{i}" for i in range(120) for kind, path in kinds]
    new = [f"http://h{i}.site.com/{path}/{i}" for i in range(30) for _, path in kinds]
    pages = spark.createDataFrame(list(enumerate(seen + new)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[len(seen) + i] for i in range(len(new))] == ["allow", "block"] * 30
