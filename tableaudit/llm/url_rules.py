"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is keyed by its labels in reverse ("www.example.com" -> "com,example,www,"),
so that a rule's host and all its subdomains form one interval of keys.  URLs and
rules are cut into the same key ranges, sorted together, and swept once: rule
hosts open on a stack and close when the sweep leaves their interval, so that the
stack always holds exactly the rule hosts around the current URL.

A rule that spans several ranges is copied to each.  The ranges are quantiles of
the URL keys themselves; a key that fills several ranges on its own (one page
linked from everywhere) is spread over all of them.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.tables import task_count

#: Sorts after every character of a key.
_LAST = "\U0010ffff"
#: Bounds the driver's sample of keys to 64,000.
MAX_RANGES, KEYS_PER_RANGE = 2_000, 32


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(","))


def _rule_key(host: str) -> str:
    return "".join(label + "," for label in reversed(host.split(".")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", id_column: str = "page_id",
               default: str = "allow") -> DataFrame:
    """Id, host, path, the longest fitting rule and its verdict for every URL.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  Without a fitting rule, ``rule`` is null and the verdict is
    ``default``; null and malformed URLs have an empty host and path, which no
    rule fits.  Repeated rows are judged alike.  Of rules with the same host
    and path, a block wins.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_column), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.col("path")))

    # Ranges of equal size; equal cuts mark a key that fills whole ranges.
    cuts = _range_cuts(urls, min(MAX_RANGES, 4 * task_count(spark)))
    ranges = len(cuts) + 1
    first, last = _cuts_passed(cuts, F.col("key"), below=True), _cuts_passed(cuts, F.col("key"), below=False)
    spread = F.pmod(F.xxhash64(F.col(id_column)), last - first + 1)
    rows = urls.select("*", (first + spread).cast("int").alias("range_no"),
                       F.lit(1).alias("is_url"), F.lit(None).cast("string").alias("rule_verdict"))

    copies = [(r.host, r.path, key, range_no, 0, r.verdict) for r in rules for key in [_rule_key(r.host)]
              for range_no in range(bisect.bisect_left(cuts, key), bisect.bisect_right(cuts, key + _LAST) + 1)]
    rule_rows = spark.createDataFrame(
        copies, "host string, path string, key string, range_no int, is_url int, rule_verdict string").withColumn(
        id_column, F.lit(None).cast(urls.schema[id_column].dataType))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, list[tuple[str, str, str]]]] = []
        current = None
        for batch in batches:
            ids, hosts, paths, keys, range_no, is_url, verdicts = (c.to_pylist() for c in batch.columns)
            picked, rule, verdict = [], [], []
            for i, key in enumerate(keys):
                if range_no[i] != current:
                    current, stack = range_no[i], []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url[i]:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((hosts[i], paths[i], verdicts[i]))
                    continue
                fits = [(len(h) + len(p), len(h), v == "block", h + p, v)
                        for _, group in stack for h, p, v in group
                        if paths[i].startswith(p) and f".{hosts[i]}".endswith(f".{h}")]
                best = max(fits, default=None)
                picked.append(i)
                rule.append(best and best[3])
                verdict.append(best[4] if best else default)
            if picked:
                kept = batch.select([0, 1, 2]).take(pa.array(picked))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(rule, pa.string()),
                                                  pa.array(verdict, pa.string())],
                                                 names=[id_column, "host", "path", "rule", "verdict"])

    kind = urls.schema[id_column].dataType.simpleString()
    return (rows.unionByName(rule_rows.select(rows.columns)).repartition(min(ranges, task_count(spark)), "range_no")
            .sortWithinPartitions("range_no", "key", "is_url")
            .mapInArrow(sweep, f"`{id_column}` {kind}, host string, path string, rule string, verdict string"))


def _range_cuts(urls: DataFrame, ranges: int) -> list[str]:
    """Quantiles of the URL keys, from ``KEYS_PER_RANGE`` random keys for each range."""
    sample = (urls.select("key", F.xxhash64("key", F.monotonically_increasing_id()).alias("h"))
              .orderBy("h").limit(KEYS_PER_RANGE * ranges))
    keys = sorted(r["key"] for r in sample.select("key").collect())
    return [keys[len(keys) * k // ranges] for k in range(1, ranges)] if keys else []


def _cuts_passed(cuts: list[str], key: Column, below: bool) -> Column:
    """How many cuts are below the key, or not above it."""

    @F.arrow_udf("int")
    def position(keys: pa.Array) -> pa.Array:
        find = bisect.bisect_left if below else bisect.bisect_right
        return pa.array([find(cuts, k) for k in keys.to_pylist()], pa.int32())

    return position(key)
