"""Columns that determine other columns, and the rows that break such a rule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.functions import columns as C
from tableaudit.functions.lineage import cut_lineage

#: Most repeated values of nearly unique columns that are sent to every task; more of them are joined by a shuffle.
BROADCAST_VALUES = 100_000


def _hashed(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The rows with ``hashes``, a hash for each column's value, null where it is missing."""
    return df.select(*keep, F.array(*[F.when(~C.missing(df, n), F.xxhash64(C.clean_value(df, n))) for n in names]).alias("hashes"))


def _repeated_values(hashed: DataFrame, columns: int) -> tuple[list[int], DataFrame]:
    """The columns where at least three of four values look unique, and their values (``a``, ``value``) that do repeat.

    A value that occurs once breaks no rule, so nearly all rows of such a determinant can be left out.
    """
    counts = hashed.agg(*[f(F.col("hashes")[i]) for i in range(columns) for f in (F.approx_count_distinct, F.count)]).first()
    keys = [i for i in range(columns) if counts[2 * i] > 0.75 * counts[2 * i + 1]]
    cells = hashed.select(F.explode(F.array(*map(F.lit, keys)).cast("array<int>")).alias("a"), "hashes").select(
        "a", F.col("hashes")[F.col("a")].alias("value"))
    repeated = cut_lineage(cells.where("value IS NOT NULL").groupBy("a", "value").count().where("count > 1").select("a", "value"))
    return keys, F.broadcast(repeated) if repeated.count() <= BROADCAST_VALUES else repeated


def _possible_pairs(hashed: DataFrame, max_violations: float, parts: Sequence[int] = (8, 2),
                    repeated: tuple[list[int], DataFrame] | None = None) -> list[tuple[int, int]]:
    """The pairs of columns that can't be ruled out without looking at all of their values.

    Each of the determinant's values keeps at most as many rows as the most frequent dependent value has.
    A pair is out, too, when an eighth (then a half) of the determinant's values alone has more violations
    than all rows with a repeated determinant value allow.
    """
    counts = hashed.select(F.posexplode("hashes").alias("a", "value")).where("value IS NOT NULL").groupBy("a", "value").count()
    found = counts.groupBy("a").agg(F.count(F.lit(1)), F.max("count"), F.sum("count"), F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0))).where("`count(1)` > 1").collect()
    total = hashed.count()
    pairs = [(a, b) for a, values, _, present, _ in found for b, _, most, other, _ in found if a != b
             and values * most >= (1 - max_violations) * (present + other - total - values)]
    allowed = {a: max_violations * repeated for a, *_, repeated in found}
    for part in parts:
        if pairs:
            seen = _by_value(hashed, pairs, part, repeated).groupBy("a", "b").agg(F.sum(F.col("n") - F.col("most"))).collect()
            out = {(a, b) for a, b, violations in seen if violations > allowed[a]}
            pairs = [p for p in pairs if p not in out]
    return pairs


def _value_groups(hashed: DataFrame, pairs: Sequence[tuple[int, int]], keep: Sequence[str] = (), part: int = 1,
                  only: DataFrame | None = None) -> DataFrame:
    """One row per row and pair of columns that are both present: the pair and hashes of both values.

    Values are hashed before the rows are multiplied.  With ``part``, only one of so many determinant values is taken;
    with ``only``, those that it lists.
    """
    dependents = F.array(*[F.struct(F.lit(a).alias("a"), F.array(*[F.lit(b) for x, b in pairs if x == a]).alias("bs"))
                           for a in dict.fromkeys(a for a, _ in pairs)])
    values = hashed.select(*keep, "hashes", F.explode(dependents).alias("to")).select(
        *keep, "hashes", "to.a", "to.bs", F.col("hashes")[F.col("to.a")].alias("value"))
    values = values.where(F.col("value").isNotNull() & (F.pmod("value", F.lit(part)) == 0))
    if only is not None:
        values = values.join(only, ["a", "value"], "left_semi")
    return values.select(*keep, "hashes", "a", "value", F.explode("bs").alias("b")).select(
        *keep, "a", "b", "value", F.col("hashes")[F.col("b")].alias("other")).where("other IS NOT NULL")


def _by_value(hashed: DataFrame, pairs: Sequence[tuple[int, int]], part: int = 1,
              repeated: tuple[list[int], DataFrame] | None = None) -> DataFrame:
    """For each pair and determinant value, its rows and those with the most frequent dependent value.

    Of the columns in ``repeated`` (see ``_repeated_values``), values that occur once are left out.
    """
    keys, only = repeated or ([], None)
    sides = [([p for p in pairs if p[0] not in keys], None), ([p for p in pairs if p[0] in keys], only)]
    groups = reduce(DataFrame.union, [_value_groups(hashed, some, part=part, only=values) for some, values in sides if some])
    return (groups.groupBy("a", "b", "value", "other").count()
            .groupBy("a", "b", "value").agg(F.sum("count").alias("n"), F.max("count").alias("most")))


def column_dependencies(df: DataFrame, exclude: Sequence[str], order_by: str, max_violations: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Pairs of columns where a value of the first fixes the value of the second, and the rows in doubt.

    The first table has, for each pair, ``repeated_rows`` (rows whose determinant value occurs again) and ``violations``
    (how few of them must go for the rule to hold), at most ``max_violations`` of them.  The second lists, by pair and
    ``order_by``, all rows whose determinant value has several dependent values.  Copies of a row count once in the first.
    Values are compared by 64-bit hashes, which keeps the shuffled rows small.
    """
    names = [f.name for f in C.analyzed_fields(df, [*exclude, order_by])]
    rows = cut_lineage(_hashed(df.select(*[C.col(c) for c in df.columns if c != order_by]).distinct(), names))
    repeated = _repeated_values(rows, len(names))
    pairs = _possible_pairs(rows, max_violations, repeated=repeated)

    def named(table: DataFrame, *more: str) -> DataFrame:
        label = F.array(*[F.lit(n) for n in names])
        return table.select(label[F.col("a")].alias("determinant"), label[F.col("b")].alias("dependent"), *more)

    values = _by_value(rows, pairs, repeated=repeated) if pairs else C.literal_rows(df.sparkSession, [], "a int, b int, value long, n long, most long")
    rules = (values.where("n > 1").groupBy("a", "b").agg(F.sum("n").alias("repeated_rows"), F.sum(F.col("n") - F.col("most")).alias("violations"))
             .where(F.col("violations") <= max_violations * F.col("repeated_rows")))
    rules = cut_lineage(named(rules, "repeated_rows", "violations"))
    broken = [(names.index(r["determinant"]), names.index(r["dependent"])) for r in rules.where("violations > 0").collect()]  # at most one row per pair of columns
    if not broken:
        return rules, df.select(F.lit("").alias("determinant"), F.lit("").alias("dependent"), order_by).where(F.lit(False))
    doubtful = _by_value(rows, broken, repeated=repeated).where("n > most").select("a", "b", "value")
    return rules, named(_value_groups(_hashed(df, names, [order_by]), broken, [order_by]).join(doubtful, ["a", "b", "value"], "left_semi"), order_by)
