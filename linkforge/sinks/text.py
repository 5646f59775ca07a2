"""Text writers for the graph layouts.

All writers refuse an existing output folder (``errorifexists``), so a job
never silently mixes its output with an older run's.  Sorted outputs use a
global ``orderBy``: Spark range-partitions on the key, so every task writes one
sorted slice and the part files concatenate in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").text(path)


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """``title<TAB>a,b,c`` lines in title byte order."""
    write_lines(
        adjacency.orderBy("title").select(F.concat_ws("\t", "title", F.array_join("links", ",")).alias("value")),
        path,
    )


def write_page_count(page_count: DataFrame, path: str) -> None:
    """The single ``total_links<TAB>N`` line of the count job."""
    write_lines(
        page_count.select(F.concat_ws("\t", F.lit("total_links"), F.col("n_pages").cast("string")).alias("value")).coalesce(1),
        path,
    )


def write_indexed(indexed: DataFrame, path: str) -> None:
    """``title<TAB>N;idx;a,b,c`` lines in index order."""
    write_lines(
        indexed.orderBy("idx").select(
            F.concat(
                F.col("title"),
                F.lit("\t"),
                F.concat_ws(";", F.col("n_pages").cast("string"), F.col("idx").cast("string"), F.array_join("links", ",")),
            ).alias("value")
        ),
        path,
    )


def write_matrix_rows(rows: DataFrame, path: str) -> None:
    """``dst<TAB>src_idx:weight,...`` lines, one per target, in target byte order."""
    cells = F.transform("entries", lambda e: F.concat_ws(":", e["src_idx"].cast("string"), e["weight"].cast("string")))
    write_lines(rows.orderBy("dst").select(F.concat_ws("\t", "dst", F.array_join(cells, ",")).alias("value")), path)


def write_index_links(joined: DataFrame, path: str) -> None:
    """``title<TAB>idx:a,b,c`` lines in title byte order, ``null`` for a missing side."""
    idx = F.coalesce(F.col("idx").cast("string"), F.lit("null"))
    links = F.coalesce(F.array_join("links", ","), F.lit("null"))
    write_lines(joined.orderBy("title").select(F.concat("title", F.lit("\t"), idx, F.lit(":"), links).alias("value")), path)


def write_offsets(records: DataFrame, path: str) -> None:
    """``end_offset<TAB>record`` lines, by file and offset."""
    write_lines(
        records.orderBy("file", "end_offset").select(
            F.concat_ws("\t", F.col("end_offset").cast("string"), "record").alias("value")
        ),
        path,
    )


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table (used for node tables and trained models' side outputs)."""
    df.write.mode("errorifexists").parquet(path)
