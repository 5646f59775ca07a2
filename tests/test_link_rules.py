"""Link candidate, target and piped-link rules on hand-made texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkforge.functions.links import distinct_link_targets, piped_link_targets, rejection_reason

# Each case: a wiki text and its sorted distinct targets under the bracket rules.
RULE_CASES = [
    ("[[A]]", ["A"]),
    ("[A]", ["A"]),
    ("[1]", ["1"]),
    ("[[a b|c]]", ["a_b"]),
    ("[[A#s]]", ["A"]),
    ("[[A#s|b]]", ["A"]),
    ("[[A|b#c]]", ["A|b"]),
    ("[[ A ]]", ["_A_"]),
    ("[[a  b]]", ["a__b"]),
    ("[[A]] [[A|x]] [[a]]", ["A", "a"]),
    ("[[A;B]]", ["A;B"]),
    ("[[[A]]]", ["[A"]),
    ("[[]]", []),
    ("[[|x]]", []),
    ("[] [[A]]", []),
    ("[]a|b]", ["]a"]),
    ("[[Cat:A]]", []),
    ("[[A|x: y]]", []),
    ("[[A|x, y]]", []),
    ("[[A & B]]", []),
    ("[http://example.org y]", []),
    ("[[#s]] [[.a]] [['a]] [[-a]] [[{a]]", []),
    ("[[A|\nb]]", []),
    ("[[A\u2028B]]", []),
    ("[[A\u00a0B]]", ["A\u00a0B"]),
    ("[[File:x|a [[B]] c [[C]]]]", ["C"]),
    ("[[A\tB]] [[C\x0bD]] [[E\fF]]", ["A_B", "C_D", "E_F"]),
    ("[[A\rB]] [[X\u0085Y]]", []),
]

PIPED_CASES = [
    ("[[a b|c]] [[N:x|y|z]] [[a b|\nd]]", ["ab", "N:x", "ab"]),
    ("[[A]] x [[B|b]] [[C]]", ["B"]),
    ("x [[A|b", []),
    ("[[[A|b]] [[|x]]", ["A", ""]),
]


def test_targets_follow_bracket_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(RULE_CASES)], "i int, text string")
    got = {r["i"]: sorted(r["t"]) for r in df.select("i", distinct_link_targets(F.col("text")).alias("t")).collect()}
    for i, (text, expected) in enumerate(RULE_CASES):
        assert got[i] == sorted(expected), (text, got[i], expected)


def test_piped_links_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PIPED_CASES)], "i int, text string")
    got = {r["i"]: r["t"] for r in df.select("i", piped_link_targets(F.col("text")).alias("t")).collect()}
    for i, (text, expected) in enumerate(PIPED_CASES):
        assert got[i] == expected, (text, got[i], expected)


def test_rejection_reasons_in_rule_order(spark):
    cases = [
        ("[[]", "too_short"),
        ("[a]", "accepted"),
        ("[[A:B]", "forbidden_char"),
        ("[[#A]", "bad_first_char"),
        ("[[.,]", "forbidden_char"),
        ("[[A]", "accepted"),
        ("[[|x]", "empty_target"),
        ("[[]x]", "empty_target"),
    ]
    df = spark.createDataFrame(cases, "c string, want string")
    for r in df.select("c", "want", rejection_reason(F.col("c")).alias("got")).collect():
        assert r["got"] == r["want"], (r["c"], r["got"], r["want"])
