"""Mixing sources to target weights.

Sources form a tree, such as domain, language, source.  A token budget flows down
from the root by the weights of each node's children.  A child that can't supply
its share (all its tokens, read up to ``max_epochs`` times) gives what it has, and
its siblings make up for the shortage by their weights; only what a whole family
lacks is passed on to the family's own siblings.

A leaf meets its share with whole passes over its documents and, for the rest, the
first tokens of one more pass in a seeded random order.  That prefix is a threshold
on each document's random number.  It is found from the token sums of 4,096 ranges
of numbers, and then inside the one range where the share ends, so that a source
with a third of the corpus is no single task's work and texts aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.tables import written

RANGES = 4_096
#: With up to so many sources, their thresholds are sent to all tasks (about 10 MB); with more, they are joined by shuffle.
MAX_SENT_SOURCES = 50_000
#: Weight of children that the tree doesn't name.
OTHERS = "*"


def word_count(text: Column) -> Column:
    """Words between white space (space and 0x09 to 0x0D): the token measure for budgets."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.filter(words, lambda w: w != "")).cast("long")


def _share(amount: float, weights: dict[str, float], supply: dict[str, float]) -> dict[str, float]:
    """Split ``amount`` by weight, never over a child's supply; what one lacks goes to the others."""
    given = dict.fromkeys(supply, 0.0)
    open_ = {name for name in supply if weights[name] > 0 and supply[name] > 0}
    while open_ and amount > 1e-6:
        total = sum(weights[name] for name in open_)
        short = {name for name in open_ if given[name] + amount * weights[name] / total >= supply[name]}
        if not short:
            for name in open_:
                given[name] += amount * weights[name] / total
            break
        for name in short:
            amount -= supply[name] - given[name]
            given[name] = supply[name]
        # Shares of the rest start over from what the open children already have, which is nothing.
        open_ -= short
    return given


def leaf_budgets(supply: Mapping[tuple[str, ...], float], weights: Mapping, budget: float) -> dict[tuple[str, ...], float]:
    """Tokens to take from every leaf.

    ``supply`` holds the tokens that each path of names can give.  ``weights``
    maps a name to its weight, or to a pair of its weight and its children's
    weights; ``"*"`` stands for all names not listed, and children without
    weights share equally.
    """
    if not supply or () in supply:
        return {path: min(budget, amount) for path, amount in supply.items()}
    families: dict[str, dict[tuple[str, ...], float]] = {}
    for path, amount in supply.items():
        families.setdefault(path[0], {})[path[1:]] = amount
    own, below = {}, {}
    for name in families:
        entry = weights.get(name, weights.get(OTHERS, 0.0 if weights else 1.0))
        own[name], below[name] = entry if isinstance(entry, tuple) else (entry, {})
    given = _share(budget, own, {name: sum(family.values()) for name, family in families.items()})
    return {(name, *path): amount for name, family in families.items()
            for path, amount in leaf_budgets(family, below[name], given[name]).items()}


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping, budget_share: float = 1.0,
                max_epochs: int = 2, seed: int = 0, id_column: str = "doc_id",
                tokens: Column | None = None) -> DataFrame:
    """Documents of the mixture: the input's columns and ``epoch`` (from 1), one row for each time a document is read.

    ``levels`` names the tree's levels from the root down, with the expression
    that places a document.  The budget is ``budget_share`` of the corpus's
    tokens.  Null names read as "".  Documents without tokens cost nothing and
    come with every pass their source begins.  Rows with equal ids share their
    random number and are taken together.  An empty table gives no rows.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])
    number = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    slim = written(docs.select(path.alias("path"), number.alias("number"), tokens.alias("tokens")), "mix-tokens")

    sizes = slim.groupBy("path").agg(F.sum("tokens").alias("tokens")).collect()  # a row for each source
    total = {tuple(r["path"]): r["tokens"] for r in sizes}
    budgets = leaf_budgets({p: n * max_epochs for p, n in total.items()}, weights, budget_share * sum(total.values()))
    plan = [(list(p), int(b // total[p]), float(b % total[p])) if total[p] else (list(p), 0, 0.0)
            for p, b in budgets.items()]
    plan = docs.sparkSession.createDataFrame(plan, "path array<string>, passes int, rest double")

    # Ranges of random numbers, in order; the share ends in the first range whose running sum exceeds it.
    width = (1 << 64) // RANGES
    range_no = F.floor(F.col("number") / F.lit(float(width))).cast("int")
    slim = slim.withColumn("range_no", range_no)
    running = Window.partitionBy("path").orderBy("range_no")
    ends = (slim.groupBy("path", "range_no").agg(F.sum("tokens").alias("n"))
            .withColumn("before", F.sum("n").over(running) - F.col("n")).join(plan, "path")
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("n") > F.col("rest")))
            .groupBy("path").agg(F.min(F.struct("range_no", "before", "rest")).alias("end")))
    inside = (slim.join(ends.select("path", "end.*"), ["path", "range_no"])
              .groupBy("path", "range_no", "before", "rest", "number").agg(F.sum("tokens").alias("n"))
              .withColumn("sum", F.col("before") + F.sum("n").over(Window.partitionBy("path").orderBy("number")))
              .where(F.col("sum") > F.col("rest")).groupBy("path").agg(F.min("number").alias("stop")))
    cuts = plan.join(inside, "path", "left").select(F.col("path").alias("_path"), F.col("passes").alias("_passes"),
                                                    F.col("stop").alias("_stop"), F.col("rest").alias("_rest"))
    if len(total) <= MAX_SENT_SOURCES:
        cuts = F.broadcast(cuts)
    passes = F.col("_passes") + ((F.col("_rest") > 0) & (F.col("_number") < F.col("_stop"))).cast("int")
    return (docs.withColumns({"_path": path, "_number": number}).join(cuts, "_path")
            .select(*docs.columns, F.explode(F.sequence(F.lit(0), F.coalesce(passes, F.col("_passes")))).alias("epoch"))
            .where(F.col("epoch") > 0))
