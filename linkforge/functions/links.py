"""Column expressions for wiki links.

A *candidate* is the leftmost shortest match of ``[``, one or more characters
other than line breaks, then ``]``.  Java's ``.`` already excludes the five line
terminators (LF, CR, U+0085, U+2028, U+2029), so the plain pattern is exact.

A candidate is turned into a *target* by these rules:

* the target starts after ``[[`` if the candidate begins with it, else after ``[``;
* candidates shorter than that offset plus two are rejected;
* candidates holding ``:``, ``,`` or ``&`` anywhere (label included) are rejected;
* candidates whose first target character is one of ``# , . & ' - {`` are rejected;
* the target ends at the first ``#``, else the first ``|``, else the first ``]``
  (a priority order, not the earliest position);
* blanks become ``_`` and empty targets are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkforge.functions.text import WHITESPACE_CLASS, remove_whitespace

CANDIDATE_PATTERN = r"\[.+?\]"

# Characters that may not open a link target.
BAD_FIRST_CHARS = ["#", ",", ".", "&", "'", "-", "{"]

# Characters that reject a candidate wherever they appear.
FORBIDDEN_PATTERN = "[:,&]"

# Labelled links after blanks are removed: brackets, target, pipe, label, closing bracket.
PIPED_LINK_PATTERN = r"\[+([^\[\]|]*)\|[^\]]*\]"

# First category tag, with an optional label after a pipe.
CATEGORY_PATTERN = r"\[\[Category:([^\]|]*)(?:\|[^\]]*)?\]\]"

REDIRECT_PATTERN = r"(?i)^[ \t\n\x0B\f\r]*#REDIRECT"

REASONS = ["too_short", "forbidden_char", "bad_first_char", "empty_target", "accepted"]


def link_candidates(text: Column) -> Column:
    """All candidates of a text, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)


def _offset(cand: Column) -> Column:
    return F.when(cand.startswith("[["), F.lit(2)).otherwise(F.lit(1))


def cut_target(cand: Column) -> Column:
    """Cut the target out of a candidate and normalise its blanks (no acceptance checks)."""
    rest = F.substr(cand, _offset(cand) + 1)
    hash_at = F.instr(rest, "#")
    pipe_at = F.instr(rest, "|")
    close_at = F.instr(rest, "]")
    end = F.when(hash_at > 0, hash_at).when(pipe_at > 0, pipe_at).otherwise(close_at)
    return F.regexp_replace(F.substring(rest, 1, end - 1), WHITESPACE_CLASS, "_")


def link_wording(cand: Column) -> Column:
    """The text a candidate shows: what follows its first pipe, or else its opening brackets, up to the closing one."""
    pipe = F.instr(cand, "|")
    start = F.when(pipe > 0, pipe).otherwise(_offset(cand)) + 1
    return F.substr(cand, start, F.length(cand) - start)


def rejection_reason(cand: Column) -> Column:
    """The first rule a candidate fails, or ``'accepted'``."""
    off = _offset(cand)
    first = F.substring(cand, off + 1, 1)
    target = cut_target(cand)
    return (
        F.when(F.length(cand) < off + 2, F.lit("too_short"))
        .when(cand.rlike(FORBIDDEN_PATTERN), F.lit("forbidden_char"))
        .when(first.isin(*BAD_FIRST_CHARS), F.lit("bad_first_char"))
        .when(target == "", F.lit("empty_target"))
        .otherwise(F.lit("accepted"))
    )


def accepted_target(cand: Column) -> Column:
    """The normalised target of an accepted candidate, else null."""
    return F.when(rejection_reason(cand) == "accepted", cut_target(cand))


def link_targets(text: Column) -> Column:
    """Accepted targets of a text in text order, repeats kept."""
    return F.filter(F.transform(link_candidates(text), accepted_target), lambda t: t.isNotNull())


def distinct_link_targets(text: Column) -> Column:
    """Distinct accepted targets of one text (one page record)."""
    return F.array_distinct(link_targets(text))


def piped_link_targets(text: Column) -> Column:
    """Targets of labelled links, in order, after every blank is removed."""
    return F.regexp_extract_all(remove_whitespace(text), F.lit(PIPED_LINK_PATTERN), 1)


def is_redirect(text: Column) -> Column:
    return text.rlike(REDIRECT_PATTERN)


def category_label(text: Column) -> Column:
    """Trimmed name of the first category tag, or null."""
    name = F.regexp_replace(F.regexp_extract(text, CATEGORY_PATTERN, 1), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    has_tag = text.rlike(CATEGORY_PATTERN)
    return F.when(has_tag, name)
