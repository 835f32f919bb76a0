"""Match URLs with host and path rules by one sorted sweep.

A host's labels in reverse order, each closed by a slash (`com/example/www/`),
sort every host next to its subdomains: the hosts that a rule covers are those
whose key begins with the rule's key. URLs and rules are sorted together by
key, and a sweep keeps the rules whose key begins the current one on a stack.
Rules that reach over several partitions are copied to each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as (verdict, host, path).
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Keys drawn per partition to place the partition bounds.
DRAWN = 50
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Find the longest rule that fits each URL.

    `rules` has the columns verdict, host and path. A rule fits its host and
    all subdomains if the URL's path begins with the rule's path; of several,
    the one with the most characters in host and path wins. Returns one row per
    input row: the id, host (lower case), path, rule (host and path; NULL if
    none fits) and verdict (the rule's, else `default`). A NULL URL or one
    without `://` has an empty host and path and fits no rule. Of rules with
    equal host and path, the smallest verdict counts. Repeated rows repeat
    their result; other columns are ignored.
    """
    after = F.when(F.instr(url_column, "://") > 0,
                   F.substring(F.col(url_column), F.instr(url_column, "://") + 3, F.length(url_column)))
    address = F.coalesce(after, F.lit(""))
    urls = pages.select(
        F.col(id_column).alias("id"),
        F.translate(F.regexp_extract(address, r"^[^/?#]*", 0), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    # The digits after the last slash spread the rows of one host over several partitions.
    spread = F.lower(F.hex(F.xxhash64("id", "path")))
    urls = urls.withColumn("key", F.concat(_host_key(F.col("host")), spread))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = sorted(r[0] for r in urls.select("key").orderBy(F.xxhash64("key")).limit(DRAWN * parts).collect())
    bounds = np.array(drawn[DRAWN::DRAWN] or [""], dtype=object)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(dtype=object), side="right").astype("int32"))

    # "0" follows "/", so this is the first key after all that begin with the rule's.
    past = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("0"))
    placed_rules = (rules.filter("host is not null and path is not null")
                    .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
                    .withColumn("key", _host_key(F.col("host")))
                    .withColumn("first", part_of("key")).withColumn("last", part_of(past))
                    .withColumn("part", F.explode(F.sequence("first", "last"))).drop("first", "last"))
    both = (urls.withColumns({"part": part_of("key"), "is_url": F.lit(True)})
            .unionByName(placed_rules.withColumn("is_url", F.lit(False)), allowMissingColumns=True))
    kind = dict(urls.dtypes)["id"]
    return (both.repartition(parts, "part").sortWithinPartitions("part", "key", "is_url", F.desc("verdict"))
            .select("part", "is_url", "id", "host", "path", "key", "verdict")
            .mapInPandas(lambda frames: _sweep(frames, default),
                         f"id {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_column))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def _sweep(frames: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Walk keys in order; `open_rules` holds (key, {path: (rule, verdict)}) for each rule host on the way."""
    part, open_rules = None, []
    for frame in frames:
        rules, verdicts = [], []
        for own_part, is_url, host, path, key, verdict in zip(
                frame["part"], frame["is_url"], frame["host"], frame["path"], frame["key"], frame["verdict"]):
            if own_part != part:
                part, open_rules = own_part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not is_url:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, {}))
                open_rules[-1][1][path] = (host + path, verdict)
                continue
            fitting = [found for _, paths in open_rules if (found := _longest(paths, path))]
            rule, verdict = max(fitting, key=lambda r: len(r[0]), default=(None, default))
            rules.append(rule)
            verdicts.append(verdict)
        urls = frame.loc[frame["is_url"], ["id", "host", "path"]]
        yield urls.assign(rule=pd.Series(rules, urls.index, dtype=object),
                          verdict=pd.Series(verdicts, urls.index, dtype=object))


def _longest(paths: dict, path: str):
    """The entry of the longest of the paths that begins the given one."""
    for size in sorted({len(p) for p in paths}, reverse=True):
        if size <= len(path) and path[:size] in paths:
            return paths[path[:size]]
    return None
