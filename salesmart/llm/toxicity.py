"""Toxicity from the nearest labelled examples, by exact weighted TF-IDF cosine.

All words of the examples span the space. A word weighs the more, the rarer it
is in the documents and the better it tells the examples' labels apart, so a
few telling words count for more than the many that all texts share. The
examples lie in an inverted index, and every document is compared with each
example that has a word in common with it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import words_of as ascii_words_of
from salesmart.llm.text_statistics import labelled_sample

# Labelled documents that may become examples.
EXAMPLES = 8_000
NEIGHBOURS = 15
# Words held by more than one in so many examples are compared as a dense matrix,
# for so many documents at once.
COMMON, TOGETHER = 16, 64


def words_of(text: str | None) -> list[bytes]:
    """Words of letters and digits in lower case, in any script."""
    return ascii_words_of(text.lower() if text else None)


@dataclass
class ExampleIndex:
    """Unit vectors of the examples that hold a word of the space, by word."""

    words: dict[bytes, int]
    word_weights: np.ndarray
    # Word i is held by examples[starts[i]:starts[i + 1]], ascending, with these weights.
    starts: np.ndarray
    examples: np.ndarray
    values: np.ndarray
    ids: list[int | None]
    labels: np.ndarray
    # The share of label 1 among examples without any word of the space, and among all.
    without: float
    prior: float

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """For every word its row in a dense matrix of the common words (others: -1), and that matrix.

        Tasks make it themselves, so that it isn't sent to them.
        """
        words = np.flatnonzero(np.diff(self.starts) * COMMON > len(self.ids))
        row, dense = np.full(len(self.words), -1), np.zeros((len(words), len(self.ids)))
        row[words] = np.arange(len(words))
        for line, a, b in zip(dense, self.starts[words], self.starts[words + 1], strict=True):
            line[self.examples[a:b]] = self.values[a:b]
        return row, dense

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and weights of a text's unit vector."""
        numbers = self.words
        known = sorted((numbers[w], n) for w, n in Counter(words_of(text)).items() if w in numbers)
        at = np.array([i for i, _ in known], np.int64)
        weights = (1 + np.log([n for _, n in known])) * self.word_weights[at]
        return at, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, at: np.ndarray, weights: np.ndarray, most: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` examples of largest cosine above 0, ties by example number; and the cosines."""
        return next(self.nearest_each([(at, weights)], most))

    def nearest_each(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], most: int = NEIGHBOURS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for every vector."""
        row_of, dense = self.common
        common = np.zeros((len(vectors), len(dense)))
        for line, (at, weights) in zip(common, vectors, strict=True):
            row = row_of[at]
            line[row[row >= 0]] = weights[row >= 0]
        for cosines, (at, weights) in zip(common @ dense, vectors, strict=True):
            rare = row_of[at] < 0
            starts, ends = self.starts[at[rare]], self.starts[at[rare] + 1]
            if len(starts):
                held = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                values = np.concatenate([self.values[x] for x in held]) * np.repeat(weights[rare], ends - starts)
                cosines += np.bincount(np.concatenate([self.examples[x] for x in held]), values, len(cosines))
            least = np.partition(cosines, -most)[-most] - 1e-11 if most < len(cosines) else 0
            best = np.flatnonzero((cosines > 1e-12) & (cosines >= least))
            found = np.round(cosines[best], 12)
            order = np.lexsort((best, -found))[:most]
            yield best[order], found[order]

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int | None]]]:
        """For every text the probability of label 1 and the ids of the neighbours that speak for it."""
        for first in range(0, len(texts), TOGETHER):
            vectors = [self.vector(text) for text in texts[first : first + TOGETHER]]
            for (at, _), (best, cosines) in zip(vectors, self.nearest_each(vectors), strict=True):
                if len(at):
                    # Votes fall with the distance; the prior counts as one distant neighbour.
                    score = (cosines @ self.labels[best] + 0.5 * self.prior) / (cosines.sum() + 0.5)
                    yield float(score), [self.ids[i] for i in best[:3]]
                else:
                    yield self.without, []


def telling(examples: list[tuple[int | None, int, dict[bytes, int]]], words: list[bytes]) -> np.ndarray:
    """How well each word tells the labels apart: its chi-square value.

    With examples of one label only, all words count the same.
    """
    totals = Counter(label for _, label, _ in examples)
    n1, n0 = totals[1], totals[0]
    if not n1 or not n0:
        return np.ones(len(words))
    by_label = {0: Counter(), 1: Counter()}
    for _, label, counts in examples:
        by_label[label].update(counts.keys())
    a, b = (np.array([by_label[label][w] for w in words], dtype=float) for label in (1, 0))
    share = (a + b) / (n1 + n0)
    spread = share * (1 - share) * (1 / n1 + 1 / n0)
    return np.divide((a / n1 - b / n0) ** 2, spread, out=np.zeros(len(words)), where=spread > 0)


def build_index(
    examples: list[tuple[int | None, int, dict[bytes, int]]], words: list[bytes], word_weights: np.ndarray
) -> ExampleIndex:
    """Index the examples (id, label, word counts) over ``words``."""
    prior = (sum(label for _, label, _ in examples) + 0.5) / (len(examples) + 1)
    number = {w: i for i, w in enumerate(words)}
    ids, labels, empty, at, values = [], [], [], [], []
    for doc_id, label, counts in examples:
        known = sorted((number[w], n) for w, n in counts.items() if w in number)
        if not known:
            empty.append(label)
            continue
        held = np.array([w for w, _ in known], np.int32)
        weights = np.array([1 + math.log(n) for _, n in known]) * word_weights[held]
        ids.append(doc_id)
        labels.append(label)
        at.append(held)
        values.append(weights / (np.linalg.norm(weights) or 1.0))
    without = (sum(empty) + prior) / (len(empty) + 1) if empty else prior
    word = np.concatenate([np.zeros(0, np.int32), *at])
    order = np.argsort(word, kind="stable")
    starts = np.searchsorted(word[order], np.arange(len(words) + 1))
    holders = np.repeat(np.arange(len(ids), dtype=np.int32), [len(x) for x in at])[order]
    values = np.concatenate([np.zeros(0), *values])[order]
    return ExampleIndex(
        number,
        word_weights,
        starts,
        holders,
        values,
        ids,
        np.array(labels, dtype=float),
        without,
        prior,
    )


def _frequencies(words: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts = frozenset(words), Counter()
        for batch in batches:
            for text in batch["text"]:
                counts[b""] += 1
                counts.update(wanted.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    return run


def _score(index: ExampleIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(index.scores(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["held_out"],
                    pa.array([s for s, _ in scored], pa.float64()),
                    pa.array([e for _, e in scored], pa.list_(pa.int64())),
                ],
                names=["doc_id", "held_out", "score", "evidence"],
            )

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, score, evidence, predicted.

    ``held_out`` marks documents whose labels are never learned from. The score
    is the probability that the document is toxic; evidence names up to three
    nearest examples. A text without any word of the examples, also a null or
    empty one, scores like the examples without words. Word frequencies cover all
    documents; examples are at most EXAMPLES labelled ones. Other columns are
    ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out")
    )
    ids = texts.where("not held_out or held_out is null").select("doc_id").distinct()
    chosen = labelled_sample(ids, labels, "toxic", EXAMPLES).withColumnsRenamed({"doc_id": "id"})
    sample = texts.join(chosen, F.col("doc_id") == F.col("id")).dropDuplicates(["doc_id"]).select("doc_id", "label", "text")
    # Examples share one object per word, which takes far less memory.
    known, examples = {}, []
    for i, label, text in sample.orderBy("doc_id").toLocalIterator():
        examples.append((i, label, {known.setdefault(w, w): n for w, n in Counter(words_of(text)).items()}))
    words = sorted(known)
    found = texts.select("text").mapInArrow(_frequencies(words), "word binary, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(zip(*(column.to_pylist() for column in found.toArrow().columns), strict=True))
    idf = np.array([math.log((1 + counts.get(b"", 0)) / (1 + counts.get(w, 0))) + 1 for w in words])
    del counts, known
    index = build_index(examples, words, idf * telling(examples, words))
    del examples
    return texts.mapInArrow(
        _score(index), "doc_id long, held_out boolean, score double, evidence array<long>"
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
