"""Statistics of whole texts as Spark columns, and labelled samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WINDOW = 8
# Shares and means that the learned rules put thresholds on.
FEATURES = [
    "word_length", "symbols", "capitals", "exclamations", "distinct_words", "stops", "repeated_lines", "log_words",
]


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def with_counts(docs: DataFrame, keep: Column | str = "doc_id") -> DataFrame:
    """(keep, text, words, counts): a null text counts as empty; other columns go.

    Words are what white space separates. n_dup_lines counts lines with a word
    that equal an earlier line.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(keep, text.alias("text"))
    kept = docs.columns[0]
    split = docs.select(
        kept,
        "text",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.translate(x, WHITE, "") != "").alias("lines"),
    )
    return split.select(
        kept,
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def features(counted: DataFrame) -> list[Column]:
    """The FEATURES of ``with_counts`` rows, as doubles; 0 where a text has no words."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    values = [
        F.col("word_chars") / n,
        F.col("n_symbols") / n,
        F.regexp_count("text", F.lit(r"\p{Lu}")) / chars,
        count_of(F.col("text"), "!") / n,
        F.size(F.array_distinct("words")) / F.sqrt(n),
        count_of(F.col("text"), ".") / n,
        F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        F.ln(n),
    ]
    return [v.cast("double").alias(name) for v, name in zip(values, FEATURES, strict=True)]


def repeated_words(counted: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside runs of WINDOW words that the text has twice or more.

    Runs are compared by hash. Only a text that repeats a run pays for sorting them.
    """
    runs = counted.withColumn(
        "_runs",
        F.expr(
            f"case when n_words > {WINDOW} then"
            f" transform(sequence(1, cast(n_words as int) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))) end"
        ),
    )
    ordered = runs.withColumn(
        "_sorted",
        F.expr(
            "case when size(array_distinct(_runs)) < size(_runs) then"
            " array_sort(transform(_runs, (h, i) -> struct(h as h, i as i))) end"
        ),
    )
    twice = ordered.withColumn(
        "_at",
        F.expr(
            "array_sort(transform(filter(_sorted, (s, j) ->"
            " coalesce(get(_sorted, j - 1).h = s.h, false) or coalesce(get(_sorted, j + 1).h = s.h, false)), s -> s.i))"
        ),
    )
    total = F.expr(
        f"aggregate(_at, struct(-{WINDOW} as last, 0L as n),"
        f" (a, i) -> struct(i as last, a.n + least({WINDOW}, i - a.last) as n), a -> a.n)"
    )
    return twice.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_runs", "_sorted", "_at")


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` of ``rows`` with a 0/1 label as column label, chosen by the hash of doc_id.

    Rows without a label are left out; of several labels for one doc_id the smallest counts.
    """
    known = (
        labels.where(F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min(label).cast("int").alias("label"))
    )
    return (
        rows.join(known, F.col("doc_id") == F.col("_id"))
        .drop("_id")
        .orderBy(F.xxhash64("doc_id", F.lit(label)), "doc_id")
        .limit(most)
    )
