"""Extract files whose sales amounts are spread unlike the whole feed's, from one small sketch per file.

The sketches are KLL quantile sketches of amounts in cents. They can be stored
and merged, so a new file is judged without reading older lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranks from a sketch of this size are off by less than 0.0007 of the lines; up to as many lines it is exact.
SKETCH_SIZE = 8192
# Distributions are compared at this many quantiles of the feed, which adds at most 1 / CUTS.
CUTS = 2000


def amount_sketches(lines: DataFrame) -> DataFrame:
    """(source_file, lines, amounts): each file's line count and sketch of its sales."""
    cents = (F.col("sales") * 100).cast("long")
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_bigint(cents, F.lit(SKETCH_SIZE)).alias("amounts")
    )


def _largest_gap(one: Column, other: Column) -> Column:
    return F.array_max(F.zip_with(one, other, lambda a, b: F.abs(a - b)))


def extract_drift(sketches: DataFrame, feed_sketches: DataFrame) -> DataFrame:
    """Each file's median sale and its largest distance from the feed's distribution, 0 to 1.

    The feed is one merged sketch of bounded size, which is made once and which every task gets. The distance is taken at each
    cut and one cent below it: between two cuts the feed's share hardly rises, and the file's only rises.
    The cuts, at most CUTS + 1 amounts, pass through the driver, since Spark looks up constant amounts only.
    """
    merged = feed_sketches.agg(F.kll_merge_agg_bigint("amounts", F.lit(SKETCH_SIZE)).alias("feed"))
    whole = feed_sketches.sparkSession.createDataFrame(merged.collect(), merged.schema)
    ranks = F.lit([i / CUTS for i in range(CUTS + 1)])
    cuts = whole.where(F.kll_sketch_get_n_bigint("feed") > 0).select(F.kll_sketch_get_quantile_bigint("feed", ranks)).first()
    amounts = sorted({x for cut in (cuts[0] if cuts else [0]) for x in (cut - 1, cut)})
    points = F.lit(amounts).cast("array<bigint>")
    shares = whole.select(F.kll_sketch_get_rank_bigint("feed", points).alias("shares"))
    gap = _largest_gap(F.kll_sketch_get_rank_bigint("amounts", points), F.col("shares"))
    median = F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)).cast("decimal(14,0)") / 100
    return sketches.crossJoin(F.broadcast(shares)).select(
        "source_file", "lines", median.cast("decimal(12,2)").alias("median_sales"), gap.alias("drift")
    )


def _drift_sql() -> str:
    from salesmart.plans.feed import VALID_LINES_SQL

    return f"""
WITH v AS (SELECT source_file, sales FROM ({VALID_LINES_SQL})),
files AS (SELECT source_file, count(*) AS lines FROM v GROUP BY 1),
amounts AS (
  SELECT sales, sum(count(*)) OVER (ORDER BY sales) / (SELECT count(*) FROM v) AS share FROM v GROUP BY 1
),
here AS (SELECT source_file, sales, count(*) AS n FROM v GROUP BY 1, 2),
shares AS (
  SELECT f.source_file, a.share, coalesce(sum(h.n) OVER (PARTITION BY f.source_file ORDER BY a.sales), 0) / f.lines AS own
  FROM files f CROSS JOIN amounts a LEFT JOIN here h ON h.source_file = f.source_file AND h.sales = a.sales
)
SELECT source_file, any_value(lines)::BIGINT AS lines,
  (SELECT quantile_disc(sales, 0.5) FROM v WHERE v.source_file = s.source_file) AS median_sales,
  max(abs(share - own))::DOUBLE AS drift
FROM shares s JOIN files USING (source_file) GROUP BY 1
"""


# DuckDB SQL stating the exact rows, which sketches approach, over the tables registered as views of their names.
EXTRACT_DRIFT_SQL = _drift_sql()
