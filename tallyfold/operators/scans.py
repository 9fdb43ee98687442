"""Running aggregates and run-length helpers that stay parallel under key skew.

A running sum "per key in arrival order" is normally a window partitioned by
the key. When one key holds a third of all rows, that window sorts a third of
the data in one task. Here the ordered axis is cut into blocks of
``block_span`` consecutive order values instead:

1. per (key, block) totals are aggregated (map-side combined);
2. a window over those totals, one row per block, gives each block the total
   of all earlier blocks of its key (a small table even for a hot key);
3. that offset is injected as a marker row at the head of its (key, block)
   and one window partitioned by (key, block) finishes the running value.

Every window partition holds at most ``block_span`` order values, so a hot key
spreads over as many tasks as it has blocks. The same shape serves running
maxima and minima, inclusive or exclusive of the current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BLOCK_ROWS = 1 << 20
LEAST_BLOCK_ROWS = 1 << 16
DEFAULT_PIECE_ROWS = 1 << 20
# Passing this as a span sizes it from the data (see span_for_rows).
DEFAULT_BLOCK_SPAN = None

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


#: Share of the rows between two of the quantiles that describe an ordering column.
QUANTILE_STEP = 0.02


def order_stats(df: DataFrame, order: str) -> tuple[list[int], int]:
    """Approximate quantiles of an ordering column, :data:`QUANTILE_STEP` apart, and the row count, in one pass."""
    steps = [i * QUANTILE_STEP for i in range(round(1 / QUANTILE_STEP) + 1)]
    quantiles, n = df.agg(F.percentile_approx(order, [min(s, 1.0) for s in steps], 1000), F.count(F.lit(1))).first()
    return quantiles or [], n


def span_for_rows(df: DataFrame, order: str, target_rows: int = DEFAULT_BLOCK_ROWS,
                  stats: tuple[list[int], int] | None = None) -> int:
    """A span of ``order`` values that holds about ``target_rows`` rows where they lie closest.

    Positions such as seq may be dense here and sparse there, and a few may lie far
    off. Sizing blocks by the densest stretch between two quantiles bounds the rows of
    every block; a far-off row just gets a block of its own. Reads only the ordering
    column, unless its ``stats`` are given.
    """
    quantiles, n = stats or order_stats(df, order)
    widths = [b - a for a, b in zip(quantiles, quantiles[1:]) if b > a]
    return max(1, int(min(widths) * target_rows / (n * QUANTILE_STEP))) if widths else 1


def span_for_cores(df: DataFrame, order: str, least_rows: int = LEAST_BLOCK_ROWS, most_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """A span of ``order`` values that gives each core about four blocks, each between these numbers of rows."""
    stats = order_stats(df, order)
    per_core = stats[1] // (4 * max(1, df.sparkSession.sparkContext.defaultParallelism))
    return span_for_rows(df, order, min(most_rows, max(least_rows, per_core)), stats)


def running_agg(df: DataFrame, keys: list[str], order: str, value: str | Column, out: str,
                how: str = "sum", inclusive: bool = True, descending: bool = False,
                block_span: int | None = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """Add ``out``: the ``how`` of ``value`` over rows of the same ``keys`` up to this row.

    Rows are ordered by the integer column ``order`` (descending when asked);
    ``inclusive`` includes the current row, otherwise only strictly earlier rows
    count (null when there are none). Rows with equal ``order`` are taken in an
    arbitrary but consistent order. Null keys form their own group. Without a
    ``block_span`` one is sized from the data.
    """
    if block_span is None:
        block_span = span_for_rows(df, order)
    agg = _AGGS[how]
    value_col = F.col(value) if isinstance(value, str) else value
    block = F.floor(F.col(order) / F.lit(block_span))
    tagged = df.withColumn("__value", value_col).withColumn("__block", block)

    block_order = F.col("__block").desc() if descending else F.col("__block").asc()
    totals = tagged.groupBy(*keys, "__block").agg(agg("__value").alias("__block_value"))
    before = Window.partitionBy(*keys).orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    markers = (totals
               .withColumn("__value", agg("__block_value").over(before))
               .filter(F.col("__value").isNotNull())
               .select(*keys, "__block", "__value", F.lit(True).alias("__marker")))

    rows = tagged.withColumn("__marker", F.lit(False))
    merged = rows.unionByName(markers, allowMissingColumns=True)
    row_order = F.col(order).desc() if descending else F.col(order).asc()
    frame_end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, "__block")
         .orderBy(F.col("__marker").desc(), row_order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    return (merged
            .withColumn(out, agg("__value").over(w))
            .filter(~F.col("__marker"))
            .drop("__value", "__block", "__marker"))


def collapse_copies(df: DataFrame, columns: list[str], weight: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` with its row count.

    Repeated rows (such as a log position stored twice) become one weighted row
    before any ordering work; the count is combined map-side, so a hot group of
    copies never travels through the shuffle as separate rows.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def expand_positions(df: DataFrame, first: str, count: str, out: str,
                     piece_rows: int = DEFAULT_PIECE_ROWS) -> DataFrame:
    """Replace each row by ``count`` rows numbered ``first``, ``first`` + 1, ...

    Rows are first cut into pieces of at most ``piece_rows`` positions, the pieces
    are spread over the cluster, and each is expanded by its own task, so a huge
    group of copies is never written out by one task.
    """
    last_piece = F.floor((F.col(count) - 1) / piece_rows)
    low = F.col(first) + F.col("__piece") * piece_rows
    high = F.least(low + piece_rows, F.col(first) + F.col(count)) - 1
    return (df.withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last_piece)))
            .repartition("__piece", first)
            .withColumn("__pos", F.explode(F.sequence(low, high)))
            .drop("__piece")
            .drop(first, count)
            .withColumnRenamed("__pos", out))
