"""Judge URLs by rules for hosts and paths.

A host's labels in reverse order ("com.example.www.") put a domain and all of its
subdomains next to each other, so a rule's host is an interval of sorted keys. URLs
and rules are sorted together and swept once: a stack holds the rules whose
interval is open, one level for each enclosing domain. Rules may be as many as the
URLs. The sorted order is cut into parts of equal size, also inside one host or one
URL that holds a large share of all rows, and each part gets a copy of the rules
that are open where it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLED_ROWS = 200_000
LAST = "\U0010ffff"
ALLOW, BLOCK = "allow", "block"

# (host, path, verdict): what the report applies unless it is given other rules.
PAGE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def url_host(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return _part(url, 2)


def _part(url: str | Column, group: int) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_key(host: str | Column) -> Column:
    """The labels in reverse order, each followed by a dot; empty for an empty host."""
    host = F.col(host) if isinstance(host, str) else host
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class _Open:
    """The rules of one host whose interval is open."""

    def __init__(self, key: str):
        self.key, self.paths, self.lengths = key, {}, []

    def add(self, path: str, rule: str, verdict: str) -> None:
        # Of two rules for the same place, the one that blocks counts.
        if self.paths.get(path, (None, ALLOW))[1] != BLOCK:
            self.paths[path] = rule, verdict
            self.lengths = sorted({len(p) for p in self.paths}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((self.paths[path[:n]] for n in self.lengths if path[:n] in self.paths), None)


def _sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    stack: list[_Open] = []
    part = None
    for batch in batches:
        out = []
        columns = (batch[c].tolist() for c in ("part", "key", "path", "rule", "verdict", "is_url"))
        for at, key, path, rule, verdict, is_url in zip(*columns, strict=True):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_url:
                found = [f for level in stack if (f := level.longest(path))]
                out.append(max(found, key=lambda f: len(f[0])) if found else (None, default))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_Open(key))
            stack[-1].add(path, rule, verdict)
        urls = batch[batch["is_url"]].drop(columns=["rule", "verdict", "part", "key", "is_url"])
        yield urls.assign(rule=[o[0] for o in out], verdict=[o[1] for o in out])


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url: str = "url", default: str = ALLOW
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for each row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if
    the URL's path starts with the rule's. The longest fitting rule decides, host and
    path taken together; without one ``default`` does and ``rule`` is null. A rule
    with an empty host fits every URL. A null host or path counts as empty, and rules
    without a verdict are left out. Null URLs have an empty host and path.
    """
    urls = pages.select(F.col(id_col).cast("long").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    urls = urls.withColumn("key", host_key("host"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, min(SAMPLED_ROWS, 200 * parts) / max(1, pages.count()))
    sample = urls.where(F.rand(1) < share).select("key", "path").toPandas()
    places = sorted(zip(sample["key"], sample["path"], strict=True))
    cuts = [places[len(places) * i // parts] for i in range(1, parts)] if places else []
    keys = np.empty(len(cuts), object)
    keys[:] = cuts

    def spots(key: pd.Series, path: pd.Series, side: str) -> np.ndarray:
        wanted = np.empty(len(key), object)
        wanted[:] = list(zip(key, path, strict=True))
        return np.searchsorted(keys, wanted, side)

    @F.pandas_udf("int")
    def url_part(key: pd.Series, path: pd.Series, chance: pd.Series) -> pd.Series:
        # A URL that fills several parts by itself is dealt over all of them.
        low, high = spots(key, path, "left"), spots(key, path, "right")
        return pd.Series(low + (chance.to_numpy() * (high - low + 1)).astype(int))

    @F.pandas_udf("array<int>")
    def rule_parts(key: pd.Series) -> pd.Series:
        first = spots(key, pd.Series([""] * len(key)), "left")
        last = spots(key + LAST, pd.Series([LAST] * len(key)), "right")
        return pd.Series([list(range(a, b + 1)) for a, b in zip(first, last, strict=True)])

    host = F.lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    known = rules.where("verdict is not null").select(
        F.explode(rule_parts(host_key(host))).alias("part"),
        host_key(host).alias("key"),
        path.alias("path"),
        F.concat(host, path).alias("rule"),
        "verdict",
        F.lit(False).alias("is_url"),
    )
    chance = F.pmod(F.xxhash64("id", "path"), F.lit(1 << 20)) / float(1 << 20)
    asked = urls.withColumn("part", url_part("key", "path", chance)).withColumn("is_url", F.lit(True))
    rows = asked.unionByName(known, allowMissingColumns=True)
    rows = rows.repartition(parts, "part").sortWithinPartitions("part", "key", "is_url")
    found = rows.select("part", "key", "is_url", "id", "host", "path", "rule", "verdict").mapInPandas(
        lambda batches: _sweep(batches, default), "id long, host string, path string, rule string, verdict string"
    )
    return found


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and whether it is allowed or blocked."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark, pages, rules).withColumnRenamed("id", "page_id")
