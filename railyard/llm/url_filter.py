"""Judges page addresses by a list of canonical addresses.

A listed address is a host with a path: it covers the host's subdomains and
all paths below.  A page's address is listed if one of its expansions, a
suffix of the host with a prefix of the path, is on the list.  A blocked Bloom
filter lets through the few expansions that may be listed, and an exact hash
join settles those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm import bloom
from railyard.llm.tables import table

#: Rules of the crawl: host and path, with their verdict.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_AFTER_SCHEME = r"(?s)^.*?://"


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, _AFTER_SCHEME + r"([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME + r"[^/?#]*([^?#]*)", 1), F.lit(""))


def expansions(host: Column, path: Column) -> Column:
    """All ``host suffix + path prefix`` addresses: suffixes start at a label, prefixes end after a slash or at the path's end."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.call_function("substring_index", host, F.lit("."), -i))
    below = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: i < F.size(parts))
    paths = F.array_distinct(F.concat(F.transform(below, lambda i: F.concat(F.call_function("substring_index", path, F.lit("/"), i), F.lit("/"))), F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for its column ``url``.

    ``listed`` has ``host, path, verdict``; a path must end in a slash, unless
    it is to match whole paths only.  Of several listed addresses that fit, the
    longest wins, then the least verdict.  An address that fits none gets
    ``otherwise``; so does a null one or one without ``://``.  Each address is
    judged once, however many rows show it.
    """
    own = listed.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("rule")).agg(F.min("verdict").alias("verdict"))
    own = own.withColumn("key", F.xxhash64("rule"))
    n_blocks = bloom.blocks_for(own.count())

    urls = pages.select("url").where("url is not null").distinct()
    tried = urls.select("url", F.explode(expansions(host_of(F.col("url")), path_of(F.col("url")))).alias("rule"))
    tried = tried.withColumn("key", F.xxhash64("rule"))
    # The filter has one row per block, 2 ** 18 at most, whatever the length of the list.
    blocks = F.broadcast(bloom.build(own, "key", n_blocks))
    possible = tried.join(blocks, bloom.block_of(F.col("key"), n_blocks) == F.col("block")).where(bloom.may_contain(F.col("key")))
    hits = possible.select("url", "rule").join(own.select("rule", "verdict"), "rule")
    found = hits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("best"))
    found = found.select(F.col("url").alias("__url"), "best")

    rows = pages.join(found, F.col("url") == F.col("__url"), "left")
    return rows.select(
        *(F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """The crawl rules' verdict on every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")
