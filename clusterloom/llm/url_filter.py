"""URL filter: allow and block rules for hosts, their subdomains and paths, by a range join.

A host written with its labels reversed (``www.example.org`` as
``org.example.www.``) starts with the reversed form of every domain above it, so
a rule's domain covers one interval of sorted hosts.  Pages are cut into ranges
of these keys; a rule goes to each range that its interval meets.  Within a range
pages and rules are swept in key order with a stack of the rules' domains that
are open at that point, which are nested in each other.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bounded sample of page keys fixes where the ranges begin; it sets their sizes only.
SAMPLE_KEYS = 20_000
#: Pages swept at a time, about; more pages make more ranges, not larger ones.
RANGE_ROWS = 200_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _range_starts(keys: DataFrame, n_keys: int, n_ranges: int) -> list[str]:
    """The keys at which the ranges after the first begin; a key that fills several ranges is repeated.

    They are read off about SAMPLE_KEYS of the ``n_keys`` rows.
    """
    sample = sorted(r[0] for r in keys.select("_key").sample(min(SAMPLE_KEYS / max(n_keys, 1), 1.0), seed=1).collect())
    return [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)] if sample else []


def _sweep(keys: np.ndarray, paths: np.ndarray, rules: pd.DataFrame) -> list[int]:
    """For each page, in key order, the place in ``rules`` of the longest rule that fits, or -1.

    ``rules`` are sorted by key, those of one domain together.
    """
    domains: list[tuple[str, dict[str, int]]] = []
    for at, (key, path) in enumerate(zip(rules["rule_key"], rules["rule_path"], strict=True)):
        if not domains or domains[-1][0] != key:
            domains.append((key, {}))
        domains[-1][1].setdefault(path, at)
    totals = rules["rule"].str.len().to_numpy()
    stack: list[tuple[str, dict[str, int], list[int]]] = []
    ahead, out, last = 0, [], None
    for key, path in zip(keys, paths, strict=True):
        if (key, path) == last:
            out.append(out[-1])
            continue
        last = (key, path)
        while ahead < len(domains) and domains[ahead][0] <= key:
            while stack and not domains[ahead][0].startswith(stack[-1][0]):
                stack.pop()
            stack.append((*domains[ahead], sorted({len(p) for p in domains[ahead][1]}, reverse=True)))
            ahead += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        best = -1
        for _, by_path, lengths in reversed(stack):
            fit = next((by_path[path[:n]] for n in lengths if n <= len(path) and path[:n] in by_path), -1)
            if fit >= 0 and (best < 0 or totals[fit] > totals[best]):
                best = fit
        out.append(best)
    return out


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", n_ranges: int | None = None) -> DataFrame:
    """Per page, the rule that fits its url and the verdict.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``host``, ``path``
    and ``verdict`` (allow or block).  Other columns are ignored.  A rule fits
    its host and all subdomains, for paths that start with its own.  The rule
    with the most characters in host and path wins; among equally long ones the
    one with the longer host.  Of equal rules, one that blocks wins.  Pages that
    no rule fits get ``default``.

    Returns page_id, host, path, rule (host and path, or null) and verdict, a row
    for each row of ``pages``.  A null url, or one without ``://``, has an empty
    host and path, which no rule fits.  A rule with a null in any column is
    ignored.
    """
    spark = pages.sparkSession
    n_pages = pages.count()
    n_ranges = n_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_pages // RANGE_ROWS)
    keyed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = keyed.withColumns({"_key": host_key(F.col("host")), "_order": F.xxhash64("page_id", "path")})
    starts = _range_starts(keyed, n_pages, n_ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series, order: pd.Series) -> pd.Series:
        """The range of a page; pages of a key that fills several ranges are dealt among them."""
        low = np.array([bisect_left(starts, k) for k in key], dtype=np.int64)
        high = np.array([bisect_right(starts, k) for k in key], dtype=np.int64)
        return pd.Series(low + order.to_numpy() % (high - low + 1)).astype("int32")

    @F.pandas_udf("array<int>")
    def ranges_met(key: pd.Series) -> pd.Series:
        """The ranges that hold keys starting with a rule's domain; ``/`` is the character after the dot."""
        return pd.Series([list(range(bisect_left(starts, k), bisect_right(starts, k[:-1] + "/") + 1)) for k in key])

    clean = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("rule_verdict"))
    placed = clean.select(
        host_key(F.col("host")).alias("rule_key"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        "rule_verdict",
    ).withColumn("_range", F.explode(ranges_met("rule_key")))

    def judge(mine: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        mine = mine.sort_values(["_key", "path"]).reset_index(drop=True)
        given = given.sort_values(["rule_key", "rule_path"]).reset_index(drop=True)
        fit = np.array(_sweep(mine["_key"].to_numpy(), mine["path"].to_numpy(), given), dtype=np.int64)
        rule = np.append(given["rule"].to_numpy(dtype=object), None)[fit]
        verdict = np.append(given["rule_verdict"].to_numpy(dtype=object), default)[fit]
        return mine[["page_id", "host", "path"]].assign(rule=rule, verdict=verdict)

    kind = pages.schema["page_id"].dataType.simpleString()
    by_range = keyed.withColumn("_range", range_of("_key", "_order")).drop("_order").groupBy("_range")
    return by_range.cogroup(placed.groupBy("_range")).applyInPandas(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )

