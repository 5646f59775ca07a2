"""Plain-Python versions of the dump jobs, written independently of the Spark code, for comparison."""

from __future__ import annotations

import collections
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

BLANKS = " \t\n\x0b\x0c\r"
CAND = re.compile("\\[[^\n\r\x85\u2028\u2029]+?\\]")
TRIM = "".join(chr(i) for i in range(33))


def files_of(path: str) -> dict[str, str]:
    t = pq.read_table(path).to_pandas().drop_duplicates(["file", "seq"]).sort_values(["file", "seq"])
    return {f: "".join(g.body) for f, g in t.groupby("file")}


def records(files: dict[str, str]) -> list[tuple]:
    """(file, record_no, record, end_offset) for every start tag followed by an end tag."""
    out = []
    for f, text in files.items():
        no = 0
        for m in re.finditer(re.escape("<page>"), text):
            e = text.find("</page>", m.start() + 6)
            if e < 0:
                break
            out.append((f, no, text[m.start(): e + 7], len(text[: e + 7].encode("utf-8"))))
            no += 1
    return out


def parse(record: str) -> tuple[str, str]:
    root = ET.fromstring(record)
    title_el = root.find("title")
    title = (title_el.text or "") if title_el is not None else ""
    texts = []
    for child in root:
        if child.tag == "text":
            texts.append(child.text or "")
        elif child.tag == "revision":
            for t in child.findall("text"):
                texts.append(t.text or "")
    return title.strip(TRIM), "\n".join(texts)


def normalize(title: str) -> str:
    return "".join("_" if ch in BLANKS else ch for ch in title).replace(",", "")


def target_of(cand: str):
    o = 2 if cand.startswith("[[") else 1
    if len(cand) < o + 2:
        return None, "too_short"
    if any(ch in cand for ch in ":,&"):
        return None, "forbidden_char"
    if cand[o] in "#,.&'-{":
        return None, "bad_first_char"
    rest = cand[o:]
    for sep in "#|]":
        if sep in rest:
            rest = rest[: rest.index(sep)]
            break
    t = "".join("_" if ch in BLANKS else ch for ch in rest)
    if not t:
        return None, "empty_target"
    return t, "accepted"


def candidates(text: str) -> list[str]:
    return CAND.findall(text)


def targets(text: str) -> list[str]:
    seen = []
    for c in candidates(text):
        t, _ = target_of(c)
        if t is not None and t not in seen:
            seen.append(t)
    return seen


def pages(files: dict[str, str], keep_project: bool = False) -> list[tuple]:
    """(file, record_no, title, text, raw_title)."""
    out = []
    for f, no, rec, _ in records(files):
        raw, text = parse(rec)
        if not keep_project and raw.startswith("Wikipedia:"):
            continue
        out.append((f, no, normalize(raw), text, raw))
    return out


def link_graph(page_rows: list[tuple]) -> dict[str, list[str]]:
    adj = collections.defaultdict(list)
    for _, _, title, text, _ in page_rows:
        adj[title].extend(targets(text))
    return {t: sorted(v) for t, v in adj.items() if v}
