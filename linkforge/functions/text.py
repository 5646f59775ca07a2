"""Column expressions for titles and whitespace.

All of them are Spark built-ins, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters the link rules treat as blanks:
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Characters removed by the XML-style trim: every code point from U+0000 to U+0020.
_XML_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Title prefix of project pages that never become graph nodes.
PROJECT_NAMESPACE_PREFIX = "Wikipedia:"


def xml_trim(col: Column) -> Column:
    """Strip leading and trailing characters U+0000 to U+0020 (Spark's ``trim`` keeps tabs and newlines)."""
    return F.regexp_replace(col, _XML_TRIM, "")


def normalize_title(col: Column) -> Column:
    """Turn a trimmed title into a node key: each blank becomes ``_`` and commas are removed."""
    return F.translate(F.regexp_replace(col, WHITESPACE_CLASS, "_"), ",", "")


def is_project_page(trimmed_title: Column) -> Column:
    """True for titles in the project namespace, which the link graph leaves out (case-sensitive)."""
    return trimmed_title.startswith(PROJECT_NAMESPACE_PREFIX)


def remove_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, WHITESPACE_CLASS, "")


def namespace_of(trimmed_title: Column) -> Column:
    """Text before the first ``:``, or ``''`` for titles without one."""
    return F.when(F.instr(trimmed_title, ":") > 0, F.substring_index(trimmed_title, ":", 1)).otherwise(F.lit(""))
