"""Records of raw files with byte offsets: the same wherever Spark cuts the files."""

from __future__ import annotations

import gzip
import os
import re
import tempfile

import pytest

from linkforge.plans.dump_jobs import raw_dump_records
from linkforge.sources.raw_dump import read_raw_records

# Files made up for the test: tags inside records, touching records, broken and cut-off ones, long and multi-byte text.
PAGE = "<page>\r\n<title>日本 é {}</title>😀</page>"
FILES = {
    "set one/a+b%20é.xml": "<mediawiki>\n" + "".join(PAGE.format("x" * (i * 7 % 90)) + "\n" * (i % 3) for i in range(60)) + "</mediawiki>\n",
    "set one/cut.xml": PAGE.format(1) + "<!-- <page> --> </page></page> <page id='1'></page><page>é<page></page><page>open",
    "ends with a tag.xml": PAGE.format(2) * 3,
    "marked.xml": "﻿" + PAGE.format(3) + " ",
    "marked, ends with a tag.xml": "﻿" + PAGE.format(3),
    "no page.xml": "<mediawiki></page></mediawiki>",
    "almost.xml": "<page>text</page",
    "empty.xml": "",
}


@pytest.fixture(scope="module")
def folder():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "wb") as out:
            out.write(text.encode())
    return base


def expected(files: dict[str, str]) -> list[tuple[str, int, str]]:
    pattern = re.compile(rb"<page>.*?</page>", re.S)
    return sorted((name, m.end(), m[0].decode()) for name, text in files.items() for m in pattern.finditer(text.encode()))


@pytest.mark.parametrize("size", [5, 7, 16, 61, 257, 4096, 1 << 27])
def test_records_and_offsets_at_any_part_size(spark, folder, size):
    original = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        got = sorted(map(tuple, read_raw_records(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original)
    assert got == expected(FILES)


def test_lines_are_written_by_file_and_offset(spark, folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    rows = sorted(map(tuple, raw_dump_records(spark, folder, out).collect()))
    assert rows == expected(FILES)
    written = "".join(open(f"{out}/{name}", newline="").read() for name in sorted(os.listdir(out)) if name.startswith("part-"))
    assert written == "".join(f"{end}\t{record}\n" for _, end, record in rows)


def test_compressed_files_stop_the_job(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with gzip.open(f"{base}/dump.xml.gz", "wb") as out:
        out.write(PAGE.format("x").encode() * 50)
    with pytest.raises(Exception, match="byte offsets need plain files: dump.xml.gz"):
        read_raw_records(spark, base).collect()
