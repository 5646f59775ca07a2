"""Raw dump files scanned with the start tag as line separator: same records at any split size."""

from __future__ import annotations

import random
import tempfile

from linkforge.sources.dump import scan_text_files
from tests import bruteforce as B


def _made_up_dump(n_pages: int = 300) -> str:
    # Made-up pages with multi-byte text of varying length, a header and a cut-off last page.
    rnd = random.Random(11)
    words = ["alpha", "béta", "γάμμα", "дельта", "ε", "日本", "zeta"]
    parts = ["<mediawiki>\n  <siteinfo><sitename>demo</sitename></siteinfo>\n"]
    for i in range(n_pages):
        body = " ".join(rnd.choice(words) for _ in range(rnd.randint(0, 60)))
        parts.append(f"  <page>\n    <title>P{i}</title>\n    <text>{body} [[P{rnd.randint(0, n_pages)}]]</text>\n  </page>\n")
    parts.append("  <page>\n    <title>Cut</title>\n    <text>never closed")
    return "".join(parts)


def test_same_records_at_any_split_size(spark):
    text = _made_up_dump()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/dump.xml", "w", encoding="utf-8") as fh:
        fh.write(text)
    expected = sorted(r for _, _, r, _ in B.records({"f": text}))
    assert len(expected) == 300
    original = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ["257", "1000", "4096", original]:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = sorted(r["record"] for r in scan_text_files(spark, folder).collect())
            assert got == expected, size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original)
