"""Jobs over folders of one-page XML export files (``page_files``: path, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators.graph import build_adjacency
from linkforge.operators.links import page_link_targets
from linkforge.operators.pages import extract_pages
from linkforge.plans.tables import table
from linkforge.session import materialize, work_path
from linkforge.sinks.text import write_adjacency


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of XML files as ``(path, content)``, one row per file (for files on disk)."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def pages_of_files(files: DataFrame) -> DataFrame:
    """``(file, title, text)`` per file, parsed like dump records; a malformed file fails the job."""
    # The XPath parser reads the whole file, so a second root or text after the first one fails too.
    page = F.when(F.xpath_boolean("content", F.lit("boolean(/page)")), F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("not a page file: "), F.col("path")))
    )
    return extract_pages(files.select(F.col("path").alias("file"), page.alias("record"))).select(
        "file", "title", "text"
    )


def page_files_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages_of_files(table(spark, folder, "page_files"))


def page_files_link_graph(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stage A over one-page files: one adjacency row per title with links, also written as text."""
    edges = page_link_targets(pages_of_files(table(spark, folder, "page_files")), keys=("file",))
    adjacency = materialize(build_adjacency(edges), "adjacency")
    write_adjacency(adjacency, out_dir or work_path(spark, "adjacency-lines"))
    return adjacency
