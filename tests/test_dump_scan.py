"""Record scanning of chunked dump files against a plain-Python scan."""

from __future__ import annotations

import os
import random

import pytest

from linkforge.sources.dump import scan_file_stats, scan_records
from tests import bruteforce as B


def _rows(df):
    return sorted(tuple(r) for r in df.select("file", "record_no", "record", "end_offset").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_plain_scan(spark, folder):
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, folder, "dump_chunks.parquet")
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), folder, "dump_chunks.parquet")
    expected = sorted(B.records(B.files_of(path)))
    got = _rows(scan_records(spark.read.parquet(path)))
    assert got == expected


def _rechunk(files, seed, sizes):
    rnd = random.Random(seed)
    rows = []
    for f, text in files.items():
        i = seq = 0
        while True:
            k = rnd.choice(sizes)
            rows.append((f, seq, text[i : i + k]))
            i += k
            seq += 1
            if i >= len(text):
                break
    rnd.shuffle(rows)
    return rows


def test_records_do_not_depend_on_chunk_cuts(spark, sf001):
    files = B.files_of(os.path.join(sf001, "dump_chunks.parquet"))
    head = {f: t[:40000] for f, t in files.items()}
    # Made-up files: nested start tags, a cut-off record, an empty file, a record split one byte at a time.
    head["nested.xml"] = "<page>x</page><page><page>y</page>z<page>w</pa"
    head["empty.xml"] = ""
    head["only-start.xml"] = "<page>only"
    head["multibyte.xml"] = "<mediawiki>é<page><title>Ä</title><text>ñ [[Ü]]</text></page>\n<page>ø</page></mediawiki>"
    expected = sorted(B.records(head))
    for seed, sizes in [(1, [1]), (2, [0, 1, 2, 3, 5, 7, 8]), (3, [13, 50, 400, 4096])]:
        rows = _rechunk(head, seed, sizes)
        df = spark.createDataFrame(rows, "file string, seq int, body string")
        assert _rows(scan_records(df)) == expected, sizes


def test_file_stats_flag_cut_off_files(spark):
    # Made-up files: one cut off inside its second record, one complete, one without records.
    rows = [
        ("a", 0, "<mediawiki><page>A</pa"), ("a", 1, "ge><page>B"),
        ("b", 0, "<page>A</page>"),
        ("c", 0, "no records"),
    ]
    df = spark.createDataFrame(rows, "file string, seq int, body string")
    stats = {r["file"]: r for r in scan_file_stats(df, scan_records(df)).collect()}
    assert (stats["a"]["chunks"], stats["a"]["records"], stats["a"]["cut_off"]) == (2, 1, True)
    assert (stats["b"]["records"], stats["b"]["cut_off"], stats["b"]["bytes"]) == (1, False, 14)
    assert (stats["c"]["chunks"], stats["c"]["records"], stats["c"]["cut_off"]) == (1, 0, False)
