"""Passages of test items in training text, found by a suffix automaton.

One automaton holds every run of words of all items. A document's words are
streamed through it; the state after each word tells the longest run that ends
there and occurs in an item. Runs of a whole window mark their words as hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import fresh_folder

WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every byte that is in no word becomes a space, and A-Z become a-z.
_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Item words that one automaton holds; more items are searched for block by block.
BLOCK_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words (letters a-z, digits and all non-ASCII characters)."""
    return text.encode().translate(_BYTES).split() if text else []


class SuffixAutomaton:
    """All runs of words of a set of items, with the items that hold each window.

    A window is ``size`` consecutive words of an item, or all words of a
    shorter item.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], size: int):
        self.size, self.vocabulary = size, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        coded = []
        for name, words in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            last = 0
            for c in codes:
                last = self._extend(last, c)
            coded.append((name, codes))
        order = sorted(range(len(self.length)), key=self.length.__getitem__)
        # The state that stands for the last ``size`` words of what a state stands for.
        self.window = [0] * len(order)
        for v in order:
            if self.length[v] >= size:
                self.window[v] = v if self.length[self.link[v]] < size else self.window[self.link[v]]
        self.items: dict[int, set[str]] = {}
        short: dict[int, dict[int, set[str]]] = {}
        for name, codes in coded:
            state = 0
            for i, c in enumerate(codes, 1):
                state = self.next[state][c]
                if i >= size:
                    self.items.setdefault(self.window[state], set()).add(name)
            if 0 < len(codes) < size:
                while self.length[self.link[state]] >= len(codes):
                    state = self.link[state]
                short.setdefault(state, {}).setdefault(len(codes), set()).add(name)
        # Whole short items that end where a state's runs end, by length.
        self.short: list[tuple] = [()] * len(order)
        for v in order[1:]:
            self.short[v] = self.short[self.link[v]] + tuple(sorted(short.get(v, {}).items()))

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, above: int, code: int) -> int:
        """The state for the run of ``above`` and ``code``, made from a longer one if need be."""
        old = self.next[above][code]
        if self.length[old] == self.length[above] + 1:
            return old
        new = self._state(self.length[above] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while above >= 0 and self.next[above].get(code) == old:
            self.next[above][code] = new
            above = self.link[above]
        return new

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code)
        new = self._state(self.length[last] + 1, 0, {})
        above = last
        while above >= 0 and code not in self.next[above]:
            self.next[above][code] = new
            above = self.link[above]
        if above >= 0:
            self.link[new] = self._split(above, code)
        return new

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Disjoint spans of words inside windows, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        following, link, length, short, size = self.next, self.link, self.length, self.short, self.size
        state = run = 0
        for i, code in enumerate(map(self.vocabulary.get, words), 1):
            if code is None:
                state = run = 0
                continue
            while state and code not in following[state]:
                state = link[state]
                run = length[state]
            state = following[state].get(code, 0)
            run = run + 1 if state else 0
            start = i
            if run >= size:
                start = i - size
                found |= self.items[self.window[state]]
            for n, items in short[state]:
                if n <= run:
                    start = min(start, i - n)
                    found |= items
            if start < i:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))
        return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str], ...], size: int) -> SuffixAutomaton:
    """The automaton of ``items`` (id, text), which a worker process keeps for its next task."""
    return SuffixAutomaton([(name, words_of(text)) for name, text in items], size)


def _search(block: tuple[tuple[str | None, str], ...], size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            automaton = _automaton(block, size)
            counts, spans, items = [], [], []
            earlier = zip(batch["spans"], batch["items"], strict=True)
            for text, (old_spans, old_items) in zip(batch["text"], earlier, strict=True):
                words = words_of(text.as_py())
                new, found = automaton.search(words)
                if old := old_spans.as_py():
                    new = _merged(new + [(s["start"], s["end"]) for s in old])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in new])
                items.append(sorted(found.union(old_items.as_py()) - {None}))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["text"],
                    pa.array(counts, pa.int64()),
                    pa.array(spans, _SPANS),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["row", "text", "n_words", "spans", "items"],
            )

    return run


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[str | None, str], ...]]:
    """The items with a text as (id, text), in blocks of about BLOCK_WORDS words."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna(subset="text").distinct()
    for name, text in rows.toLocalIterator():
        words = len(words_of(text))
        if block and size + words > BLOCK_WORDS:
            yield tuple(block)
            block, size = [], 0
        block.append((name, text))
        size += words
    yield tuple(block)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every row of ``docs`` as (row, text, n_words, spans, items).

    row holds the document's other columns, spans the disjoint runs of word
    numbers that lie inside a window of any item, and items the ids of the
    items that have a window there. A null text has no words, and items
    without words are never found. Passages of items without an id are found
    like others, but add nothing to the ids. Tasks build the automaton from the
    items' texts. Items beyond BLOCK_WORDS words go into further automata. What
    one of them found is stored before the next is built, so neither a task nor
    the driver ever holds more than a block of items.
    """
    spark = docs.sparkSession
    others = [docs[c] for c in docs.columns if c != "text"]
    found = docs.select(
        F.struct(*others).alias("row"),
        docs["text"].cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = found.schema
    for number, block in enumerate(_blocks(items)):
        if number:
            folder = fresh_folder(spark, "passages")
            found.write.parquet(folder)
            found = spark.read.schema(schema).parquet(folder)
        found = found.mapInArrow(_search(block, window), schema)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    n_hit counts the words inside any occurrence of a window. items_sha256 is
    the digest of the found items' ids, sorted and joined by commas.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return find_passages(docs, items, window).select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word = re.compile(WORD)
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            if spans:
                data = text.encode()
                at = [m.span() for m in word.finditer(data.lower())]
                kept, end = [], 0
                for s in spans:
                    kept.append(data[end : at[s["start"]][0]])
                    end = at[s["end"] - 1][1]
                text = b"".join([*kept, data[end:]]).decode()
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` with every found passage cut out of its text.

    A document of which more than ``max_coverage`` of the words are hit goes
    altogether. Texts without a hit stay as they are, down to the last byte.
    An n_chars column is brought in line with the new text.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = find_passages(docs, items, window).where(hit <= F.col("n_words") * max_coverage)
    row = found.schema["row"].dataType
    cut = found.select("row", "text", "spans").mapInArrow(_cut, found.select("row", "text").schema)
    columns = []
    for name in docs.columns:
        value = F.col("text") if name == "text" else F.col("row")[name]
        if name == "n_chars":
            value = F.when(F.col("text").isNull(), value).otherwise(F.length("text")).cast(row["n_chars"].dataType)
        columns.append(value.alias(name))
    return cut.select(*columns)
