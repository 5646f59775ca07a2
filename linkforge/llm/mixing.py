"""Mixing documents to target shares of tokens by iterative proportional fitting.

Tokens are counted for each combination of source, language and topic, called a
cell.  The counts are raked: scaled to the targets of one attribute after
another until all of them hold.  The factor of each cell then becomes the
probability with which its documents are drawn.  Cells with too few tokens for
their factor are drawn whole, and the others are raked again to make up for it.
Cells and targets are tables, so an attribute may have any number of values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from linkforge.session import materialize, release

#: Up to this many cells are raked in one task, without a shuffle.
ONE_TASK = 1_000_000
#: Rounds of raking between two looks at how far off the shares are.
ROUNDS = 4


def text_form(text: Column) -> Column:
    """A topic by the form of a text: licensed work, listing, notice or prose."""
    body = F.coalesce(text, F.lit(""))
    return (
        F.when(F.lower(body).contains("licensed under"), "licensed")
        .when(F.size(F.split(body, r" \| ")) > 10, "listing")
        .when((F.upper(body) == body) & body.rlike(r"\p{L}"), "notice")
        .otherwise("prose")
    )


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def rake(cells: DataFrame, axes: int, cap: float = float("inf"), tolerance: float = 1e-8) -> tuple[DataFrame, float]:
    """Scale the factors ``f`` of the cells until the tokens drawn for every value reach its goal.

    A cell has its share of the tokens ``n`` and, for each axis ``i``, its value
    ``g<i>`` and that value's ``goal<i>``; it draws ``n`` times its factor, or
    times ``cap`` if that is less.  Stops within ``tolerance`` or when
    goals that contradict each other allow no more progress, and returns the
    stored cells and how far the worst value is off.
    """
    before = float("inf")
    while True:
        now = cells
        for _ in range(ROUNDS):
            now = now.withColumn("off", F.lit(0.0))
            for i in range(axes):
                drawn = F.sum(F.col("n") * F.least(F.lit(cap), "f")).over(Window.partitionBy(f"g{i}"))
                now = now.withColumn("drawn", drawn).withColumn("off", F.greatest("off", F.abs(F.col("drawn") - F.col(f"goal{i}"))))
                now = now.withColumn("f", F.when(F.col("drawn") > 0, F.col("f") * F.col(f"goal{i}") / F.col("drawn")).otherwise(F.col("f")))
        now = materialize(now.drop("drawn"), "cells")
        release(cells)
        off = now.where("n > 0").agg(F.max("off")).first()[0]
        cells = _together(now)
        if off < tolerance or off > 0.99 * before:
            return cells, off
        before = off


def _together(cells: DataFrame) -> DataFrame:
    """Stored cells in one partition if they are few."""
    if cells.count() > ONE_TASK:
        return cells
    one = cells.coalesce(1)
    one._linkforge_path = cells._linkforge_path
    return one


def widest_draw(cells: DataFrame, short: float) -> float:
    """The largest share of all tokens to draw with at most the part ``short`` of it missing from cells that have too few."""
    low, high = cells.where("n > 0").agg(F.least(F.lit(1.0), 1 / F.max("f")), F.lit(1.0)).first()
    for _ in range(3):
        tried = np.geomspace(low, high, 50).tolist()
        missing = F.sum(F.col("n") * F.greatest(F.lit(0.0), F.col("k") * F.col("f") - 1))
        sums = dict(cells.select("n", "f", F.explode(F.array(*map(F.lit, tried))).alias("k")).groupBy("k").agg(missing).collect())
        fits = [k for k in tried if sums[k] <= short * k]
        low = max(fits, default=low)
        high = min((k for k in tried if k > low), default=low)
    return low


def reachable_goals(cells: DataFrame, axes: int, share: float) -> DataFrame:
    """Goals for drawing ``share`` of all tokens: no value's goal exceeds its tokens, and the others make up for it."""
    rise = [share] * axes
    goals = lambda: [F.least(F.col(f"all{i}"), F.col(f"goal{i}") * rise[i]) for i in range(axes)]
    for _ in range(100):
        # Each cell adds its part of its value's goal, so every value counts once.
        sums = cells.where("n > 0").agg(*[F.sum(F.col("n") / F.col(f"all{i}") * g) for i, g in enumerate(goals())]).first()
        if max(abs(share - s) for s in sums) < 1e-7:
            break
        rise = [r * share / s for r, s in zip(rise, sums, strict=True)]
    return cells.withColumns({f"goal{i}": g for i, g in enumerate(goals())})


def tempered_targets(df: DataFrame, columns: list[str], tokens: Column, power: float = 0.9) -> dict[str, DataFrame]:
    """Targets that flatten the present token shares: each share to this power, scaled to sum to 1.

    Every value gets a target of its own, in a table ``value, share``; what is
    left to 1 is the share of nulls.
    """
    out = {}
    for column in columns:
        counted = df.select(F.col(f"`{column}`").alias("value"), F.coalesce(tokens, F.lit(0)).alias("n")).groupBy("value").agg(F.sum("n").cast("double").alias("n"))
        flat = materialize(counted.where("n > 0").withColumn("n", F.pow("n", F.lit(power))), "targets")
        whole = flat.agg(F.sum("n")).first()[0] or 1.0
        out[column] = flat.where("value is not null").select("value", (F.col("n") / whole).alias("share"))
    return out


def _cells(df: DataFrame, targets: dict[str, dict | DataFrame], tokens: Column) -> DataFrame:
    """The stored cells of ``df`` with their token shares and the goals of their values; none if there are no tokens."""
    values = [f"v{i}" for i in range(len(targets))]
    cells = df.select(*[F.col(f"`{c}`").alias(v) for c, v in zip(targets, values, strict=True)], F.coalesce(tokens, F.lit(0)).alias("n"))
    cells = materialize(cells.groupBy(*values).agg(F.sum("n").cast("double").alias("n")), "cells")
    whole = cells.agg(F.sum("n")).first()[0] or 0.0
    counted = cells.where(F.lit(whole > 0)).withColumn("n", F.col("n") / (whole or 1.0)).withColumn("f", F.lit(1.0))
    for i, goal in enumerate(targets.values()):
        if isinstance(goal, dict):
            schema = StructType().add("value", cells.schema[f"v{i}"].dataType).add("share", DoubleType())
            goal = df.sparkSession.createDataFrame([(v, float(s)) for v, s in goal.items()], schema)
        rest = max(0.0, 1 - (goal.agg(F.sum("share")).first()[0] or 0.0))
        named = goal.select(F.col("value").alias(f"g{i}"), F.col("share").alias(f"goal{i}"))
        counted = counted.join(named, F.col(f"v{i}") == F.col(f"g{i}"), "left").fillna(rest, [f"goal{i}"])
    for i in range(len(targets)):
        counted = counted.withColumn(f"all{i}", F.sum("n").over(Window.partitionBy(f"g{i}")))
    out = _together(materialize(counted, "cells"))
    release(cells)
    # Goals of values without tokens are spread over the others.
    parts = [F.col("n") / F.col(f"all{i}") for i in range(len(targets))]
    sums = out.where("n > 0").agg(*[F.sum(p * F.col(f"goal{i}")) for i, p in enumerate(parts)], *map(F.sum, parts)).first()
    path = out._linkforge_path
    for i in range(len(targets)):
        goal = F.col(f"goal{i}") / sums[i] if sums[i] else F.lit(1 / (sums[len(targets) + i] or 1))
        out = out.withColumn(f"goal{i}", F.when(F.col(f"all{i}") > 0, goal).otherwise(0.0))
    out._linkforge_path = path
    return out


def mix_to_targets(
    df: DataFrame,
    targets: dict[str, dict | DataFrame],
    tokens: Column,
    key: str = "doc_id",
    share: float | None = None,
    seed: int = 0,
    counted_on: DataFrame | None = None,
    short: float = 0.01,
    nearest: bool = False,
) -> DataFrame:
    """Give every row the probability that brings the token shares to ``targets``, and draw.

    ``targets`` maps a column to the shares of its values, as a dictionary or a
    table ``value, share``; what is left to 1 is the share of all other values
    and nulls together.  Targets that contradict each other raise a ValueError,
    or are met as nearly as they allow if ``nearest`` is set.

    ``share`` is the part of all tokens to draw.  No row is drawn twice, so
    cells with too few tokens are drawn whole and the others make up for them.
    By default as much is drawn as leaves such cells short of at most the part
    ``short`` of the drawn tokens; a rare cell can't lower it by more than its
    own weight.  ``counted_on`` is a stored table with the attributes and tokens
    of the same rows, which saves counting them on ``df`` where they are costly
    to compute.

    Adds ``mix_tokens``, ``mix_weight`` (the factor on the row's tokens),
    ``mix_probability`` and ``mix_kept``, replacing columns of these names.
    Drawing depends only on ``key`` and ``seed``.  Rows without tokens get the
    factor of their cell as well; with no tokens at all, every row is kept.
    """
    axes = len(targets)
    cells = _cells(df if counted_on is None else counted_on, targets, tokens)
    if cells.where("n > 0").isEmpty():
        fitted = cells.withColumns({"weight": F.lit(1.0), "probability": F.lit(1.0)})
    else:
        cells, off = rake(cells, axes)
        if off > 1e-6 and not nearest:
            raise ValueError(f"the target shares can't all hold; they are still off by {off:.2g}")
        drawn = widest_draw(cells, short) if share is None else min(1.0, share)
        start = reachable_goals(cells, axes, drawn).withColumns({"weight": F.col("f"), "f": F.col("f") * drawn})
        fitted = rake(start, axes, cap=1.0, tolerance=1e-5)[0].withColumn("probability", F.least(F.lit(1.0), "f"))
    names = {f"v{i}": f"__mix_{i}" for i in range(axes)}
    fitted = fitted.select(*[F.col(v).alias(n) for v, n in names.items()], F.col("weight").alias("__weight"), F.col("probability").alias("__probability"))
    same = F.lit(True)
    for c, n in zip(targets, names.values(), strict=True):
        same = same & F.col(f"`{c}`").eqNullSafe(F.col(n))
    draw = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (
        df.join(fitted, same, "left")
        .withColumn("mix_tokens", F.coalesce(tokens, F.lit(0)).cast("bigint"))
        .withColumn("mix_weight", F.coalesce("__weight", F.lit(1.0)))
        .withColumn("mix_probability", F.coalesce("__probability", F.lit(1.0)))
        .withColumn("mix_kept", draw < F.col("mix_probability"))
        .drop(*names.values(), "__weight", "__probability")
    )
