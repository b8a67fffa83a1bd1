"""Periodic runs of words in whole texts, found by recursive frequency splitting.

A run is a stretch of words that repeats with a period at least three times,
so each of its words occurs three times or more inside it. A word that is
rarer within its segment can be in no run and splits the segment there. The
parts are counted and split again until nothing changes; most prose is gone by
then. Only the segments that survive are scanned lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.hashing import shingle_hashes, span_hashes, text_slices, token_spans, white_words

# A run has at least so many words, and at least so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Words compared at once when lags are scanned.
GRAM = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def surviving_segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges that may hold runs; ``bounds[i]:bounds[i + 1]`` are the words of text i."""
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, code = np.unique(words, return_inverse=True)
    kinds = int(code.max()) + 1 if len(code) else 1
    while len(at):
        _, same, count = np.unique(segment * kinds + code[at], return_inverse=True, return_counts=True)
        often = count[same] >= LEAST_PERIODS
        at, segment = at[often], segment[often]
        starts = np.ones(len(at), dtype=bool)
        starts[1:] = (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])
        segment = np.cumsum(starts) - 1
        long = np.bincount(segment, minlength=1)[segment] >= LEAST_WORDS if len(at) else often[:0]
        stable = often.all() and long.all()
        at, segment = at[long], segment[long]
        if stable:
            break
    cuts = np.flatnonzero(np.diff(segment, prepend=-1, append=-1))
    return [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _reach(same_ahead: np.ndarray, same_behind: np.ndarray) -> int:
    """How many leading values of both arrays are equal, in steps that double."""
    done, step, size = 0, 64, min(len(same_ahead), len(same_behind))
    while done < size:
        differ = np.flatnonzero(same_ahead[done : min(done + step, size)] != same_behind[done : min(done + step, size)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) of a segment, by start, then period.

    At the lag of its period, a run has at least two periods of equal words in
    a row, so equal groups of GRAM words need only be looked for at steps of
    about that length: the scan takes n log n comparisons for n words.
    """
    size = len(words)
    grams, _ = shingle_hashes(words, np.array([0, size]), GRAM)
    found: dict[tuple[int, int], int] = {}
    known = np.zeros((0, 3), dtype=np.int64)
    for lag in range(1, size // LEAST_PERIODS + 1):
        need = max(LEAST_WORDS - lag, (LEAST_PERIODS - 1) * lag)
        step = need - GRAM + 1
        ahead = grams[lag::step]
        hits = np.flatnonzero(grams[: size - lag : step][: len(ahead)] == ahead) * step
        if not len(hits):
            continue
        # A run also repeats at every multiple of its period.
        inside = known[(lag % known[:, 2] == 0) & (known[:, 1] - known[:, 0] >= lag + GRAM)]
        for start, end, _ in inside:
            hits = hits[(hits < start) | (hits + lag + GRAM > end)]
        last, fresh = -1, []
        for at in hits.tolist():
            if at < last:
                continue
            start = at - _reach(words[:at][::-1], words[lag : at + lag][::-1])
            last = at + _reach(words[at : size - lag], words[at + lag :])
            if last - start >= need and (start, last + lag) not in found:
                found[start, last + lag] = lag
                fresh.append((start, last + lag, lag))
        if fresh:
            known = np.concatenate([known, np.array(fresh)])
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside = white_words()
    for batch in batches:
        for first, end, data, offsets in text_slices(batch["text"]):
            starts, ends = token_spans(data, offsets, inside)
            bounds = np.searchsorted(starts, offsets)
            words = span_hashes(data, starts, ends, lower=False)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(end - first)]
            for a, b in surviving_segments(words, bounds):
                text = int(np.searchsorted(bounds, a, "right")) - 1
                runs[text] += [(a - int(bounds[text]) + s, n, p) for s, n, p in runs_of(words[a:b])]
            raw, collapsed = data.tobytes(), []
            for i, found in enumerate(runs):
                kept = raw[offsets[i] : offsets[i + 1]].split()
                if found:
                    stays = np.ones(len(kept), dtype=bool)
                    for start, length, period in found:
                        stays[start + period : start + length] = False
                    kept = [kept[k] for k in np.flatnonzero(stays)]
                collapsed.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"].slice(first, end - first),
                    pa.array(np.diff(bounds)),
                    pa.array(
                        [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs],
                        pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")])),
                    ),
                    pa.array(collapsed, pa.string()),
                ],
                names=["row", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as (row, n_words, runs, collapsed).

    row holds the document's columns but for text. runs has each maximal
    stretch of at least 24 words that repeats with a smallest period of at
    most a third of its length, as (start, length, period) in words, by start,
    then period. collapsed is the text's words joined by single spaces,
    without those that lie in a run after its first period. White space alone
    separates words; case counts. A null or empty text has no words, no runs
    and an empty collapsed text. Repeated rows each give a row.
    """
    others = [docs[c] for c in docs.columns if c != "text"]
    found = docs.select(F.struct(*others).alias("row"), docs["text"].cast("string").alias("text"))
    made = f"n_words bigint, runs {RUNS}, collapsed string"
    return found.mapInArrow(_find, StructType([found.schema["row"], *StructType.fromDDL(made)]))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_runs, its strongest run, and digests of its runs and collapsed text.

    The strongest run has the greatest length for its period; ties go to the
    smallest start, then period. Without runs, its four columns are null.
    """
    stronger = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("best", stronger)
        .select(
            "row.doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
