"""Readers for the text outputs of earlier graph runs.

Three layouts exist, all ``key<TAB>value`` lines:

* adjacency: ``title<TAB>a,b,c``
* indexed:   ``title<TAB>N;idx;a,b,c`` (targets may hold ``;``, so the value is split at most twice)
* keyed:     ``key<TAB>value`` where the key ``!_all-links_`` holds a whole vocabulary

The parsers take a DataFrame with a ``line`` column, so they serve both text
folders (:func:`read_lines`) and tables of lines.  Malformed lines fail the job
through ``raise_error`` rather than being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_KEY = "!_all-links_"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file, line)`` rows."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``title`` before the first tab; ``links`` = the next tab-free field split on commas."""
    line = F.col(line_col)
    checked = F.when(F.instr(line, "\t") > 0, line).otherwise(
        F.raise_error(F.concat(F.lit("adjacency line without a tab: "), F.substring(line, 1, 200)))
    )
    keep = [c for c in lines.columns if c != line_col]
    rest = F.substring_index(F.substr(checked, F.instr(line, "\t") + 1), "\t", 1)
    return lines.select(
        *keep,
        F.substring_index(checked, "\t", 1).alias("title"),
        F.split(rest, ",", -1).alias("links"),
    )


def parse_indexed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``title``, ``n_pages``, ``idx`` and ``links`` of ``title<TAB>N;idx;a,b,c`` lines."""
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    rest = F.substr(line, tab + 1)
    parts = F.split(rest, ";", 3)
    n = F.element_at(parts, 1).try_cast("bigint")
    idx = F.element_at(parts, 2).try_cast("bigint")
    digits = r"^[0-9]+$"
    ok = (
        (tab > 0)
        & (F.size(parts) == 3)
        & F.element_at(parts, 1).rlike(digits)
        & F.element_at(parts, 2).rlike(digits)
        & n.isNotNull()
        & idx.isNotNull()
    )
    fail = F.raise_error(F.concat(F.lit("indexed line does not fit title<TAB>N;idx;links: "), F.substring(line, 1, 200)))
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(
        *keep,
        # Each column carries the check, as a caller may use any of them alone.
        F.when(ok, F.substring_index(line, "\t", 1)).otherwise(fail).alias("title"),
        F.when(ok, n).otherwise(fail).alias("n_pages"),
        F.when(ok, idx).otherwise(fail).alias("idx"),
        F.when(ok, F.split(F.element_at(parts, 3), ",", -1)).otherwise(fail).alias("links"),
    )


def parse_keyed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``key`` and ``value`` of ``key<TAB>value`` lines; a line without a tab is all key, with an empty value."""
    line = F.col(line_col)
    return lines.select(
        F.substring_index(line, "\t", 1).alias("key"),
        F.when(F.instr(line, "\t") > 0, F.substr(line, F.instr(line, "\t") + 1)).otherwise("").alias("value"),
    )
