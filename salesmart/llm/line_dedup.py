"""Lines that repeat an earlier line of the corpus, exactly or up to one word.

Two lines are one edit apart if a word of one was replaced, or if one has a
word that the other lacks. Then they are equal once the word in question is
left out, so every line is entered under the hash of each variant with one
word missing. The key of a variant also says which word is missing (for
replaced words) or that the rest is a line of its own (for added ones), so
equal keys mean lines within one edit. Under each key only the earliest line is
looked at by all others: no pairs are formed.

A line goes only if it is near one that stays. Lines without an earlier partner
stay, and their partners go; the same is then done with the lines left. Each
line that goes is compared word by word with the one that it repeats.

Before that, lines that can't have a partner are left out. One edit leaves the
first or the second half of a line as it was, so only lines that share a half
with another line, at the right length, are entered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.hashing import mix, span_hashes, text_slices, token_spans, white_words
from salesmart.session import fresh_folder

# Shorter lines only count as repeated if they are equal: one word is a quarter of
# them or more, so lines that differ in it mostly say different things.
LEAST_WORDS = 5

_STEP = 0xD1342543DE82EF95
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


class Lines:
    """The lines with words of a run of texts: hashes of any stretch of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends = token_spans(data, offsets, white_words())
        breaks = np.flatnonzero(data == 10)
        # The line of a word, counted over the run; texts are lines of their own.
        text = np.searchsorted(offsets, starts, "right") - 1
        breaks_before = np.searchsorted(breaks, starts)
        line = breaks_before + text
        first = np.flatnonzero(np.diff(line, prepend=-1))
        self.text = text[first]
        self.number = breaks_before[first] - np.searchsorted(breaks, offsets[self.text])
        self.start = first
        self.first_byte = starts[first]
        self.words = np.diff(np.append(first, len(starts)))
        self.end_byte = ends[first + self.words - 1]
        place = np.full(len(starts) + 1, _STEP, dtype=np.uint64)
        place[0] = 1
        self.power = np.multiply.accumulate(place)
        self.inverse = np.multiply.accumulate(np.where(np.arange(len(starts) + 1) > 0, _BACK, np.uint64(1)))
        self.sums = np.zeros(len(starts) + 1, dtype=np.uint64)
        np.cumsum(span_hashes(data, starts, ends, lower=False) * self.power[:-1], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A polynomial over the words start..end, the same wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    @staticmethod
    def key(raw: np.ndarray, words: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
        """A hash of the raw value with a length and a kind."""
        return mix(raw ^ mix(np.asarray(words).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D) + np.asarray(kind).astype(np.uint64)))

    def halves(self) -> np.ndarray:
        """Four keys for every line: either half, as a line of its length and as one with a word added."""
        keys = []
        end = self.start + self.words
        for length in (self.words, self.words - 1):
            half = length // 2
            keys += [
                self.key(self.raw(self.start, self.start + half), length, 1),
                self.key(self.raw(end - (length - half), end), length, 2),
            ]
        return np.stack(keys, axis=1)

    def variants(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """(key, role) of the line and of all its variants with one word missing.

        Roles: 0 the line, 1 a variant that may equal a line, 2 one that marks its missing word.
        """
        start, n = self.start[at], int(self.words[at])
        missing = np.arange(n)
        left = self.raw(np.full(n, start), start + missing)
        right = self.raw(start + missing + 1, np.full(n, start + n))
        rest = left + right * self.power[missing]
        whole = self.raw(np.array([start]), np.array([start + n]))
        keys = [self.key(whole, n, 3), self.key(rest, n - 1, 3), self.key(rest, n, 4 + missing)]
        return np.concatenate(keys), np.repeat(np.array([0, 1, 2], np.int32), [1, n, n])


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_slices(batch["text"]):
            lines = Lines(data, offsets)
            if not len(lines.start):
                continue
            long = lines.words >= LEAST_WORDS
            halves = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(long * 4)]).astype(np.int32)),
                _signed(lines.halves()[long].reshape(-1)),
            )
            whole = lines.key(lines.raw(lines.start, lines.start + lines.words), lines.words, 3)
            rows = pa.array(row + lines.text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(rows),
                    batch["text_hash"].take(rows),
                    pa.array(lines.number.astype(np.int32)),
                    _signed(whole),
                    halves,
                ],
                names=["doc_id", "text_hash", "line", "hash", "halves"],
            )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch["wanted"].to_pylist()
        for row, end, data, offsets in text_slices(batch["text"]):
            lines = Lines(data, offsets)
            at = {(t, n): i for i, (t, n) in enumerate(zip(lines.text.tolist(), lines.number.tolist(), strict=True))}
            for r in range(row, end):
                for number in wanted[r]:
                    i = at[r - row, number]
                    keys, roles = lines.variants(i)
                    words = data[lines.first_byte[i] : lines.end_byte[i]].tobytes().decode()
                    yield pa.RecordBatch.from_arrays(
                        [
                            _signed(keys),
                            pa.array(roles),
                            _signed(np.repeat(keys[:1], len(keys))),
                            pa.array([words] + [None] * (len(keys) - 1), pa.string()),
                        ],
                        names=["key", "role", "hash", "words"],
                    )


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether two lists of words are equal but for one word added, missing or replaced."""
    same = 0
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    return a[same + 1 :] in (b[same + 1 :], b[same:]) or a[same:] == b[same + 1 :]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words"].to_pylist(), batch["kept_words"].to_pylist(), strict=True)
        near = [within_one_edit(a.encode().split(), b.encode().split()) for a, b in pairs]
        yield batch.select(["hash"]).filter(pa.array(near, pa.bool_()))


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _earliest_partner(entries: DataFrame, among: DataFrame) -> DataFrame:
    """``entries`` with ``other``: the earliest line (place, hash) of ``among`` that the entry's key puts within one edit."""
    line = F.struct("place", "hash")
    first_of = lambda role: F.min(F.when(F.col("role") == role, line))
    firsts = among.groupBy(F.col("key").alias("k")).agg(
        first_of(0).alias("line_itself"), first_of(1).alias("longer"), first_of(2).alias("replaced")
    )
    role = F.col("role")
    other = F.when(role == 0, F.col("longer")).when(role == 1, F.col("line_itself")).otherwise(F.col("replaced"))
    return entries.join(firsts, F.col("key") == F.col("k")).select("hash", "place", other.alias("other"))


def _replaced_lines(entries: DataFrame) -> DataFrame:
    """(hash, kept): every line of ``entries`` (key, role, hash, place) that is near an earlier line that stays.

    A round settles every line whose earlier partners are settled, so there are
    as many rounds as the longest chain of lines, each near the next, needs.
    """
    found = None
    while not entries.isEmpty():
        partners = _earliest_partner(entries, entries).groupBy("hash").agg(
            F.min("other.place").alias("low"), F.first("place").alias("place")
        )
        stay = _stored(partners.where("low is null or low >= place").select("hash"), "lines-that-stay")
        near = _earliest_partner(entries, entries.join(stay, "hash", "left_semi")).where("other.place < place")
        gone = _stored(near.groupBy("hash").agg(F.min("other")["hash"].alias("kept")), "lines-that-go")
        found = gone if found is None else found.union(gone)
        settled = stay.union(gone.select("hash"))
        entries = _stored(entries.join(settled, "hash", "left_anti"), "open-lines")
    return found if found is not None else entries.select("hash", F.col("hash").alias("kept"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per text with words: doc_id, text_hash, n_lines, dropped (ascending numbers of lines to drop).

    Lines are numbered from 0 at each newline; those without words are never
    dropped and don't count. The corpus is ordered by doc_id (null last),
    text_hash (xxhash64 of the text) and line. A line is dropped if an earlier
    line is equal (white space between words aside), or, from LEAST_WORDS words
    on, if it differs by one word added, missing or replaced from an earlier
    line that is not dropped. Two texts under one doc_id are told apart; rows
    that repeat both are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lines = _stored(
        texts.mapInArrow(_lines, "doc_id long, text_hash long, line int, hash long, halves array<long>"), "lines"
    )

    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "line")
    firsts = _stored(
        lines.groupBy("hash")
        .agg(F.min(place).alias("first"), F.first("halves").alias("halves"))
        .select("hash", "first.*", "halves"),
        "distinct-lines",
    )
    sides = firsts.select("hash", "doc_id", "text_hash", "line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = sides.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("half")
    wanted = (
        sides.join(shared, "half", "left_semi")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("of"))
        .agg(F.array_sort(F.collect_set("line")).alias("wanted"))
    )
    entered = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("of")))
    variants = _stored(
        entered.select("text", "wanted").mapInArrow(_variants, "key long, role int, hash long, words string"),
        "line-variants",
    )
    # Keys under which two lines meet: a line and longer ones, or lines with another word in the same place.
    met = (
        variants.groupBy("key")
        .agg(*[f(c).alias(n + c) for c in ("hash", "role") for f, n in ((F.min, "low_"), (F.max, "high_"))])
        .where("low_hash < high_hash and (low_role = 2 or low_role < high_role)")
        .select("key")
    )
    meeting = _stored(variants.select("key", "role", "hash").join(met, "key", "left_semi"), "meeting-lines")
    places = firsts.select("hash", place.alias("place"))
    replaced = _replaced_lines(_stored(meeting.join(places, "hash"), "open-lines"))
    words = variants.where("role = 0").select("hash", "words").dropDuplicates(["hash"])
    kept_words = words.select(F.col("hash").alias("kept"), F.col("words").alias("kept_words"))
    edited = replaced.join(words, "hash").join(kept_words, "kept").mapInArrow(_verified, "hash long")

    decided = firsts.join(edited.withColumn("edited", F.lit(True)), "hash", "left").select(
        F.col("hash").alias("decided"), place.alias("first"), F.coalesce("edited", F.lit(False)).alias("edited")
    )
    return (
        lines.join(decided, F.col("hash") == F.col("decided"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count_distinct("line").cast("int").alias("n_lines"),
            F.array_sort(F.collect_set(F.when(F.col("edited") | (F.col("first") < place), F.col("line")))).alias("dropped"),
        )
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` names; other lines stay as they are."""
    found = repeated_lines(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped")
    )
    kept = F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains("_dropped", i))
    text = F.when(F.size("_dropped") > 0, F.array_join(kept, "\n")).otherwise(docs["text"])
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"].cast("string")) == F.col("_hash"))
    joined = docs.join(found, same, "left")
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
