"""Mixing sources to target weights over a tree such as language > source.

A token budget flows down the tree.  Each node divides its budget among its
children by their weights; a child that can't use its part (it holds too few
tokens, even repeated ``max_epochs`` times) leaves the rest to its siblings.
Only what a whole branch can't use goes to the branches beside it.  A leaf
fills its budget with whole epochs of its documents and then with a prefix of
one more epoch, in an order drawn anew from the seed for each epoch.

Everything is built-in DataFrame functions; the tree and its budgets stay
DataFrames, so millions of sources are no matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_BITS = 10  # an epoch's order is first summed up in 2 ** PREFIX_BITS parts


def approximate_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, one at least: close enough to budget by."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _share(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``budget``: the parent's ``above`` divided by ``weight``, no child
    over its ``room``.

    In order of room per weight, a child is full if an even level over it and
    all later ones would reach its room; the first that isn't sets the level.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.col("room") / F.col("weight"), "name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("above") - F.coalesce(F.sum("room").over(earlier), F.lit(0))
    levels = children.withColumn("level", left / F.sum("weight").over(later))
    levels = levels.withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(family)
    return levels.withColumn("common", common).withColumn(
        "budget", F.when(F.col("full"), F.col("room")).otherwise(F.col("common") * F.col("weight"))
    )


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float | None,
    temper: float, max_epochs: int,
) -> DataFrame:
    """``budget`` in tokens for each row of ``leaves`` (the level columns and
    their ``tokens``).

    ``weights`` gives a node's weight among its siblings by path, such as
    ``("en",)`` or ``("en", "news")``; a node not listed weighs its tokens to
    the power ``temper``, scaled so that these nodes share what the listed
    siblings leave of 1.  No ``budget`` means all tokens there are, once.
    """
    room = leaves.withColumn("root", F.lit("")).withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    root = room.groupBy("root").agg(
        F.least(F.lit(float("inf") if budget is None else float(budget)), F.sum("tokens").cast("double"), F.sum("room"))
        if budget is None
        else F.least(F.lit(float(budget)), F.sum("room"))
    ).toDF("root", "above")
    given, parents = root, ["root"]
    for depth in range(1, len(levels) + 1):
        path = ["root", *levels[:depth]]
        nodes = room.groupBy(*path).agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
        stated = F.lit(None).cast("double")
        for names, weight in weights.items():
            if len(names) == depth:
                match = F.lit(True)
                for level, name in zip(levels, names):
                    match = match & (F.col(level) == name)
                stated = F.when(match, float(weight)).otherwise(stated)
        free = F.when(stated.isNull(), F.pow("tokens", F.lit(temper)))
        family = Window.partitionBy(*parents)
        rest = F.greatest(1 - F.coalesce(F.sum(stated).over(family), F.lit(0.0)), F.lit(1e-6))
        nodes = nodes.withColumn("weight", F.coalesce(stated, free / F.sum(free).over(family) * rest))
        shared = _share(nodes.join(given, parents).withColumn("name", F.col(levels[depth - 1])), parents)
        given, parents = shared.select(*path, F.col("budget").alias("above")), path
    return given.select(*levels, F.col("above").alias("budget"))


def mix(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    budget: float | None = None,
    temper: float = 0.7,
    max_epochs: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``row`` (each document as a struct), ``tokens`` and ``copies``: how often
    the mixture takes it, 0 for documents beyond their leaf's budget.

    A null level value is a source of its own, named by an empty text.  A leaf
    stops before the document that would pass its budget.
    """
    names = [f"level{i}" for i in range(len(levels))]
    rows = docs.select(
        F.struct("*").alias("row"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)],
        approximate_tokens(F.col(text_column)).alias("tokens"),
        F.xxhash64(id_column, text_column).alias("key"),
    )
    narrow = rows.drop("row").checkpoint()
    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, weights, budget, temper, max_epochs)
    leaves = leaves.join(budgets, names).select(
        *names,
        "budget",
        "tokens",
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("epochs"),
    )
    # Rounding may leave the budget just under whole epochs: nothing is left then, not a further epoch.
    rest = F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens"))
    leaves = leaves.select(*names, "epochs", rest.alias("rest")).checkpoint()

    # The last epoch's order is a seeded hash.  Parts of its range are summed up first, so that only the part
    # in which the budget runs out is put in order.
    place = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("key"))
    placed = narrow.join(leaves, names).withColumn("place", place)
    placed = placed.withColumn("part", F.shiftright("place", 64 - PREFIX_BITS))
    parts = placed.groupBy(*names, "rest", "part").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*names).orderBy("part"))
    last = parts.withColumn("so_far", so_far).where("so_far > rest").groupBy(*names)
    last = last.agg(F.min("part").alias("part"), F.min(F.col("so_far")).alias("so_far"), F.min_by("tokens", "part").alias("own"))
    last = last.select(*names, "part", (F.col("so_far") - F.col("own")).alias("before"))
    inside = placed.join(last, [*names, "part"])
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    cut = inside.withColumn("running", running).where("running > rest").groupBy(*names).agg(F.min("place").alias("cut"))
    chosen = leaves.join(cut, names, "left")
    return rows.join(chosen, names).select(
        "row", "tokens", (F.col("epochs") + F.coalesce((place < F.col("cut")).cast("int"), F.lit(0))).alias("copies")
    )
