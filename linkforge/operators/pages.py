"""Page records to pages: XML projection, the title filter and title normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.text import is_project_page, normalize_title, xml_trim
from linkforge.functions.xml import PAGE_SCHEMA, PARSE_OPTIONS, page_text, raw_title


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse every record once and add ``raw_title`` (trimmed, before normalisation) and ``text``.

    The parse is wrapped in ``inline(array(...))`` so the optimiser cannot copy
    the ``from_xml`` call into each column that uses it.  A record that is not
    well-formed XML fails the job.
    """
    keep = [c for c in records.columns if c != record_col]
    parsed = records.select(
        *keep,
        F.col(record_col).alias("_record"),
        F.inline(F.array(F.from_xml(F.col(record_col), PAGE_SCHEMA, PARSE_OPTIONS))),
    )
    rebuilt = F.struct("title", "text", "revision")
    return parsed.select(*keep, xml_trim(raw_title(rebuilt)).alias("raw_title"), page_text(rebuilt, F.col("_record")).alias("text"))


def extract_pages(records: DataFrame, record_col: str = "record", keep_project_pages: bool = False) -> DataFrame:
    """Pages of a record table: the normalised ``title`` and ``text``, plus ``raw_title``.

    Titles starting with ``Wikipedia:`` (after trimming) are dropped unless
    ``keep_project_pages`` is set.  Several records may share a title; an empty
    title is kept.
    """
    parsed = parse_records(records, record_col)
    if not keep_project_pages:
        parsed = parsed.where(~is_project_page(F.col("raw_title")))
    return parsed.withColumn("title", normalize_title(F.col("raw_title")))
