"""Dense, ordered row numbers for a whole DataFrame without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted by the order, each row gets its
position inside its partition, and the per-partition row counts (one number per
partition, so a bounded list) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import ensure_checkpoint_dir


def with_row_index_and_count(df: DataFrame, order: list[Column], name: str = "pos", start: int = 1,
                             partitions: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with ``name`` numbering its rows start, start+1, ... by ``order``, and the row count.

    Rows that tie on ``order`` get distinct, consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Reliable checkpoint in the shared folder: the numbering is computed once and
    # survives a lost executor, and counting the partitions does not re-sort the data.
    tagged = tagged.checkpoint(eager=True)
    counts = dict(tagged.groupBy("_part").count().collect())
    parts = max(counts, default=-1) + 1
    offsets, total = [], 0
    for p in range(parts):
        offsets.append(total)
        total += counts.get(p, 0)
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          F.col("_part") + 1)
    out = tagged.select(
        *[F.col(c) for c in df.columns],
        (offset + within + F.lit(start)).cast("bigint").alias(name),
    )
    return out, total


def with_row_index(df: DataFrame, order: list[Column], name: str = "pos", start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order`` over the whole DataFrame."""
    return with_row_index_and_count(df, order, name, start, partitions)[0]


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The row count is taken first, so only a side of proven size is broadcast;
    a larger side is joined by shuffling, where adaptive execution can split
    skewed partitions.
    """
    from trafficlens import settings

    limit = settings.BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df
