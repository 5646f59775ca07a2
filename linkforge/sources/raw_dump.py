"""Page records of raw dump files, keyed by their byte offset.

Spark cuts a large file into parts and reads them in parallel, with the end tag
as line separator, so a part may begin anywhere, even inside a tag or a
character.  A task knows how many bytes it has read since its part's first line.
The bytes of all parts before it come from a table with one row a part, which is
summed up along each file.  The texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkforge.session import materialize
from linkforge.sources.dump import END_TAG, START_TAG

#: Readers leave out the three-byte mark that some files begin with.
BYTE_ORDER_MARK = 3


def _name_below(root: str) -> Column:
    """A file's path without the folder ``root``, with escaped characters restored."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = root.partition(":")[2] if ":" in root.split("/")[0] else root
    folder = "/" + folder.strip("/") + "/"
    at = F.instr(path, folder)
    return F.when(at > 0, F.substr(path, at + len(folder))).otherwise(F.substring_index(path, "/", -1))


def read_raw_records(spark: SparkSession, path: str, start_tag: str = START_TAG, end_tag: str = END_TAG) -> DataFrame:
    """Records of the plain files in and below the folder ``path``: ``(file, end_offset, record)``.

    A record runs from a start tag through the first end tag after it, tags
    inside it included, and the search goes on behind it.  ``end_offset`` counts
    the bytes from the start of the file to just after the end tag; ``file`` is
    the path below the folder.  A record that is still open at the end of its file
    is dropped; files without records and empty files give no rows.  Compressed
    files stop the job, since their parts have no offsets.
    """
    lines = spark.read.option("lineSep", end_tag).option("recursiveFileLookup", "true").text(path)
    start = F.instr("value", start_tag)
    lines = lines.select(
        _name_below(path).alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_size").alias("size"),
        (F.octet_length("value") + len(end_tag.encode())).cast("bigint").alias("n"),
        F.when(start > 0, F.concat(F.substr("value", start), F.lit(end_tag))).alias("record"),
    )

    parts = materialize(lines.groupBy("file", "size", "part").agg(F.sum("n").alias("n")), "parts")
    whole = Window.partitionBy("file")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The last line counts as if it had an end tag; the file's size tells whether it has one.
    tag, over = len(end_tag.encode()), F.sum("n").over(whole) - F.col("size")
    marked = over.isin(-BYTE_ORDER_MARK, tag - BYTE_ORDER_MARK)
    plain = over.isin(0, tag) | marked
    begins = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.when(marked, BYTE_ORDER_MARK).otherwise(0)
    stop = F.raise_error(F.concat(F.lit("byte offsets need plain files: "), F.col("file"))).cast("bigint")
    parts = parts.select("file", "part", F.when(plain, begins).otherwise(stop).alias("begins"))

    def count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each line's length by the bytes read since its part's first line."""
        now, read = None, 0
        for batch in batches:
            names, starts, sizes, n, records = batch.columns
            place = np.asarray(starts)
            sums = np.cumsum(np.asarray(n))
            # A task may read several parts; a new one starts where the file or the part changes.
            new = np.append(True, place[1:] != place[:-1])
            new[1:] |= np.asarray(pc.not_equal(names[1:], names[:-1]))
            heads = np.flatnonzero(new)
            before = np.append(0, sums)[heads]
            if now == (names[0].as_py(), place[0]):
                before[0] -= read
            ends = sums - np.repeat(before, np.diff(np.append(heads, len(place))))
            now, read = (names[-1].as_py(), place[-1]), int(ends[-1])
            yield pa.RecordBatch.from_arrays([names, starts, sizes, pa.array(ends), records], names=batch.schema.names)

    counted = lines.mapInArrow(count_on, lines.schema).where(F.col("record").isNotNull())
    found = counted.join(parts, ["file", "part"]).withColumn("end_offset", F.col("begins") + F.col("n"))
    return found.where("end_offset <= size").select("file", "end_offset", "record")
