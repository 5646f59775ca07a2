"""Column expressions for change-feed payloads (one ``<page>`` document per event)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Same projection as dump pages, plus a column that receives unparsable documents.
CHECKED_PAGE_SCHEMA = "title string, text array<string>, revision array<struct<text:string>>, _malformed string"

# Who saved the revision.
AUTHOR_SCHEMA = "revision array<struct<contributor:struct<username:string,ip:string>>>"

CHECKED_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
}

# Name of the root element, after an optional XML declaration, comments or a doctype.
ROOT_PATTERN = r"(?s)^(?:\s++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+<([^\s/>!?]+)"
# What may follow the root element.  Possessive, so that long runs of blanks need no stack.
AFTER_ROOT = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"

REASON_MISSING = "missing"
REASON_MALFORMED = "malformed"
REASON_NO_PAGE = "no_page"


def root_name(payload: Column) -> Column:
    return F.regexp_extract(payload, ROOT_PATTERN, 1)


def ends_with_root(payload: Column, root: Column) -> Column:
    """One root element, closed by its end tag or by itself, and after it only blanks, comments or instructions."""
    end = F.concat(F.lit("(?s)</\\Q"), root, F.lit("\\E\\s*>" + AFTER_ROOT))
    closed = F.regexp_like(payload, F.concat(end, F.lit("$"))) | payload.rlike("(?s)/>" + AFTER_ROOT + "$")
    second = F.regexp_like(payload, F.concat(end, F.lit("<\\Q"), root, F.lit("\\E[\\s/>]")))
    return closed & ~second
