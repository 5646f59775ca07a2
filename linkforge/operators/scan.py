"""Ordered scans and gap-free numbering without a single-task window.

``Window.partitionBy(file).orderBy(seq)`` sends a whole file to one task, and
an unpartitioned window sends the whole table.  The helpers here keep every
window group bounded:

* :func:`exclusive_prefix_sums` works in two levels - rows within blocks of
  ``block_size`` consecutive positions, then block totals along the key.  The
  second level holds one row per block, so a file of a million chunks becomes a
  window of about a thousand rows.
* :func:`gap_free_index` range-partitions by the sort key, numbers rows inside
  each partition and adds the counts of earlier partitions.  Only one row per
  partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.session import reliable_checkpoint

BLOCK_SIZE = 1024


def exclusive_prefix_sums(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
    with_totals: bool = False,
) -> DataFrame:
    """Add ``<v>_before`` = sum of ``v`` over earlier rows of the same key, for each value column.

    ``order_col`` must be an integer position that is dense or nearly so (such
    as a chunk sequence number); it defines both the order and the blocks.
    With ``with_totals`` the key's grand total ``<v>_total`` is added as well.
    """
    part_cols = list(part_cols)
    blk = "_scan_block"
    d = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))

    w_in = Window.partitionBy(*part_cols, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = d.select(
        *d.columns,
        *[F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"_in_{v}") for v in value_cols],
    )

    totals = d.groupBy(*part_cols, blk).agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    w_blk = Window.partitionBy(*part_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    extra = []
    if with_totals:
        w_all = Window.partitionBy(*part_cols)
        extra = [F.sum(f"_bt_{v}").over(w_all).alias(f"{v}_total") for v in value_cols]
    before_blocks = totals.select(
        *part_cols,
        blk,
        *[F.coalesce(F.sum(f"_bt_{v}").over(w_blk), F.lit(0)).alias(f"_bb_{v}") for v in value_cols],
        *extra,
    )

    # Rows already lie together by block, so the totals are shuffled to them and not broadcast through the driver.
    out = inner.join(before_blocks.hint("shuffle_hash"), [*part_cols, blk])
    cols = [c for c in df.columns]
    sums = [(F.col(f"_in_{v}") + F.col(f"_bb_{v}")).cast("bigint").alias(f"{v}_before") for v in value_cols]
    tots = [F.col(f"{v}_total").cast("bigint").alias(f"{v}_total") for v in value_cols] if with_totals else []
    return out.select(*cols, *sums, *tots)


def gap_free_index(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    index_col: str = "idx",
    num_partitions: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Number every row 0..N-1 in the order of ``order_cols`` (ties in any order).

    Plan: add a unique tie-breaker, range-partition on (keys, tie-breaker) so a
    repeated key spreads over several tasks, sort within partitions, and read
    each row's position from ``monotonically_increasing_id`` (partition index in
    the upper bits, position in the lower 33).  The partitioned table is
    checkpointed so the counting pass and the numbering pass see the same
    partitions; the per-partition counts (one row per partition) are collected
    and turned into offsets.  With ``total_col`` the row count N is added to
    every row as well, at no extra pass.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tie = "_idx_tie"
    pos = "_idx_pos"
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *keys, F.col(tie))
        .sortWithinPartitions(*keys, F.col(tie))
        .withColumn(pos, F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    part = F.shiftright(F.col(pos), 33)
    counts = ranged.groupBy(part.alias("p")).count().collect()
    offsets = [0] * (num_partitions + 1)
    by_part = {int(r["p"]): int(r["count"]) for r in counts}
    running = 0
    for p in range(num_partitions + 1):
        offsets[p] = running
        running += by_part.get(p, 0)
    offset_arr = F.array(*[F.lit(o).cast("bigint") for o in offsets])
    local = F.col(pos).bitwiseAND(F.lit((1 << 33) - 1))
    out = ranged.withColumn(index_col, F.element_at(offset_arr, (part + 1).cast("int")) + local).drop(tie, pos)
    if total_col:
        out = out.withColumn(total_col, F.lit(running).cast("bigint"))
    return out
