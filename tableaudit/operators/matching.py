"""Finding the rows of one person who appears under several ids or e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.columns import WS_CLASS
from tableaudit.functions.lineage import cut_lineage


def comparable_email(value: Column) -> Column:
    """Lower case without surrounding white space; null for texts without an @."""
    email = F.lower(F.regexp_replace(value, f"^{WS_CLASS}+|{WS_CLASS}+$", ""))
    return F.when(email.contains("@"), email)


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for all nodes of ``links(a, b)``: two nodes have the same root if a chain of links joins them.

    The root is the smallest node.  Every pass links neighbours to the smallest node around them, so
    long chains shrink fast, and only minima are grouped: a node with very many links is no
    problem for one task.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.union(edges.select("root", "root").distinct())
        before = state
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").where("root != least").select("root", "least")
        edges = cut_lineage(smaller.union(smallest).toDF("node", "root").distinct())


def match_people(rows: DataFrame, id_column: str, email_column: str) -> DataFrame:
    """``rows`` that have an id or an e-mail, with the ``person`` they belong to.

    Rows with the same id or e-mail, directly or through other rows, are one person.  The other new columns are
    the compared ``email`` and the smallest id and e-mail of the person, ``person_id`` and ``person_email``.
    """
    email = comparable_email(F.col(email_column))
    id_node, email_node = F.concat(F.lit("i"), F.col(id_column).cast("string")), F.concat(F.lit("e"), F.col("email"))
    named = (rows.withColumn("email", email).withColumn("node", F.coalesce(id_node, email_node)).where("node IS NOT NULL"))
    pairs = cut_lineage(named.select("node", id_column, "email").distinct())
    roots = connected(pairs.where("email IS NOT NULL").select(F.col("node").alias("a"), email_node.alias("b")))
    people = pairs.join(roots, "node", "left").withColumn("person", F.coalesce("root", "node"))
    names = people.groupBy("person").agg(F.min(id_column).alias("person_id"), F.min("email").alias("person_email"))
    known = people.select("node", "person").distinct().join(names, "person")
    return named.join(known, "node").drop("node")
