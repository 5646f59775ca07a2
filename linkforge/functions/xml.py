"""XML projection of a page record.

``from_xml`` (Spark's streaming StAX parser) decodes entities and CDATA and,
in FAILFAST mode, fails the job on a record that is not well formed.  Only the
three elements the graph needs are in the schema, so the rest of the record is
skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_SCHEMA = "title string, text array<string>, revision array<struct<text:string>>"

PARSE_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "FAILFAST",
}


# Comments, CDATA sections and instructions may hold what looks like a tag; a tag's attributes may hold ">".
NO_TAGS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
TAG = r"""<[^\s>!?](?:[^"'>]|"[^"]*+"|'[^']*+')*+>"""


def _own_text_places(record: Column) -> Column:
    """For each text and revision child of the page, in document order, whether it is a text."""
    tags = F.regexp_extract_all(F.regexp_replace(record, NO_TAGS, ""), F.lit(TAG), 0)
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<boolean>").alias("texts"))

    def step(state: Column, tag: Column) -> Column:
        name = F.lower(F.regexp_extract(tag, r"^</?([^\s/>]+)", 1))
        closes, single = tag.startswith("</"), tag.endswith("/>")
        child = ~closes & (state["depth"] == 1) & name.isin("text", "revision")
        texts = F.when(child, F.concat(state["texts"], F.array(name == "text"))).otherwise(state["texts"])
        return F.struct((state["depth"] + F.when(closes, -1).when(single, 0).otherwise(1)).alias("depth"), texts.alias("texts"))

    return F.aggregate(tags, start, step, lambda state: state["texts"])


def page_text(parsed: Column, record: Column) -> Column:
    """Text of the page's own text children and of its revisions, joined by a line break in document order.

    The parser returns the two kinds apart.  Only a page that has both needs a
    second look at ``record``, its XML, to tell in which order they stand.
    """
    none = F.array().cast("array<string>")
    own = F.coalesce(parsed.getField("text"), none)
    revisions = F.coalesce(parsed.getField("revision").getField("text"), none)
    places = _own_text_places(record)
    # The n-th place of a kind holds the n-th text of that kind.
    nth = F.transform(places, lambda text, i: F.size(F.filter(F.slice(places, 1, i + 1), lambda other: other == text)))
    ordered = F.zip_with(places, nth, lambda text, n: F.when(text, F.get(own, n - 1)).otherwise(F.get(revisions, n - 1)))
    mixed = (F.size(own) > 0) & (F.size(revisions) > 0)
    return F.array_join(F.when(mixed, ordered).otherwise(F.concat(own, revisions)), "\n")


def raw_title(parsed: Column) -> Column:
    return F.coalesce(parsed.getField("title"), F.lit(""))
