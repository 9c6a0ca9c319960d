"""Judge web addresses by long lists of sites and sections, exactly and without a join.

A Bloom filter says yes to all listed keys and, by mistake, to some others. But
all keys that will ever be asked for are known here: those of the corpus. So a
second filter holds the mistakes of the first among them, a third the mistakes of
the second, and so on until none is left. This cascade takes a few bits a key and
gives the exact answer for every address of the corpus, within the scan.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.spans import mix
from tarmac.llm.storage import stored

#: Listed keys in one cascade at most; longer lists are cut into several, which are asked one after the other.
KEYS_PER_CASCADE = 2_000_000
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits and how many of them a key sets. Keys are pairs of 64-bit hashes."""

    bits: np.ndarray
    n_hashes: int
    depth: int

    @staticmethod
    def of(keys: np.ndarray, n_hashes: int, depth: int) -> Level:
        level = Level(np.zeros(max(8, math.ceil(len(keys) * n_hashes / math.log(2) / 8)), np.uint8), n_hashes, depth)
        for at in level._places(keys):
            np.bitwise_or.at(level.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return level

    def _places(self, keys: np.ndarray):
        for k in range(self.n_hashes):
            step = np.uint64(self.depth * 64 + k)
            yield mix(keys[:, 0] + step * (keys[:, 1] | np.uint64(1))) % np.uint64(8 * len(self.bits))

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in self._places(keys):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def add_levels(first: Level, listed: np.ndarray, mistaken: np.ndarray) -> list[Level]:
    """The whole cascade: ``first`` holds ``listed`` and also says yes to ``mistaken``, the only such keys there are."""
    levels = [first]
    inside, outside = listed, mistaken
    while len(outside):
        levels.append(Level.of(outside, 1, len(levels)))
        inside, outside = outside, inside[levels[-1].has(inside)]
    return levels


def is_listed(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is if the number of levels that say yes, before one says no, is odd."""
    listed = np.zeros(len(keys), bool)
    left = np.arange(len(keys))
    for level in levels:
        left = left[level.has(keys[left])]
        listed[left] ^= True
    return listed


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address: both empty without ``://``; the host's A-Z lower-cased; no query or fragment."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")

    def before(text: Column, marks: str) -> Column:
        for mark in marks:
            text = F.substring_index(text, mark, 1)
        return text

    host = before(rest, "/?#")
    return F.translate(host, UPPER, LOWER), before(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), "?#")


def _candidate_keys(rules: DataFrame) -> Column:
    """All keys, longest first, under which a row's host and path could be listed.

    These are the host's ends after a dot with the path's beginnings, in the lengths that rules have, so
    their number depends on the rules and not on how long an address is.
    """
    lengths = rules.groupBy(F.char_length("host").alias("host")).agg(F.collect_set(F.char_length("path")).alias("paths")).collect()
    lengths = F.from_json(F.lit(json.dumps([r.asDict() for r in lengths])), "array<struct<host int, paths array<int>>>")
    host, path = F.col("host"), F.col("path")
    spare = F.char_length(host)
    hosts = F.filter(lengths, lambda x: (spare == x.host) | ((spare > x.host) & (F.substring(host, spare - x.host, F.lit(1)) == ".")))
    keys = F.flatten(F.transform(hosts, lambda x: F.transform(
        F.filter(x.paths, lambda n: n <= F.char_length(path)),
        lambda n: F.struct((x.host + n).alias("length"), x.host.alias("host"),
                           F.concat(F.right(host, x.host), F.left(path, n)).alias("key")))))
    return F.transform(F.sort_array(keys, asc=False), lambda x: x.key)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(F.lit(n), key).alias(f"h{n}") for n in range(2)]


def _collected(keys: DataFrame) -> np.ndarray:
    table = keys.toArrow()
    return np.stack([table.column(i).to_numpy().view(np.uint64) for i in range(2)], 1)


def build_cascade(listed: DataFrame, corpus_keys: DataFrame, n_corpus_keys: int) -> list[Level]:
    """The cascade for the column ``key`` of ``listed``, exact for every ``key`` of ``corpus_keys``.

    The first level has as many bits as make its mistakes about as many as the listed keys. So what comes to
    the driver, the listed keys' hashes and those of the mistakes, is bounded by the length of the list.
    """
    keys = _collected(listed.select(*_hashes(F.col("key"))).distinct())
    first = Level.of(keys, max(1, math.ceil(math.log2(max(2, n_corpus_keys / max(1, len(keys)))))), 0)

    @F.arrow_udf("boolean")
    def passes(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(first.has(np.stack([a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64)], 1)))

    yes = _collected(corpus_keys.select(*_hashes(F.col("key"))).where(passes("h0", "h1")).distinct())
    pair = np.dtype([("a", np.uint64), ("b", np.uint64)])
    mistaken = ~np.isin(np.ascontiguousarray(yes).view(pair).ravel(), np.ascontiguousarray(keys).view(pair).ravel())
    return add_levels(first, keys, yes[mistaken])


def _first_listed(keys: Column, levels: list[Level]) -> Column:
    """The first of an array of keys that the cascade lists; null if none is."""
    @F.arrow_udf("int")
    def position(a: pa.Array, b: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(a).to_numpy(zero_copy_only=False)
        hashes = np.stack([x.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b)], 1)
        hits = np.flatnonzero(is_listed(levels, hashes))
        rows, first = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hits], return_index=True)
        found = np.zeros(len(sizes), np.int32)
        found[rows] = hits[first] - (np.cumsum(sizes) - sizes)[rows] + 1
        return pa.array(found, mask=found == 0)

    return F.get(keys, position(F.transform(keys, lambda key: _hashes(key)[0]), F.transform(keys, lambda key: _hashes(key)[1])) - 1)


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
                    keys_per_cascade: int = KEYS_PER_CASCADE) -> DataFrame:
    """Find the rule that decides each page's address.

    ``pages`` has page_id and url, ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains, if the address's path starts with the rule's. The longest fitting rule decides; if one
    key is both allowed and blocked, it is blocked. Rules without a host or with another verdict are left out,
    and a null path is empty. Returns page_id, host, path, rule (host and path in one, null if none fits) and
    verdict (``otherwise`` if none fits), one row for each row of ``pages``; other columns are not read.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict") \
        .where("host <> '' AND verdict IN ('allow', 'block')")
    host, path = address_parts(F.col("url"))
    judged = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    candidates = _candidate_keys(rules)
    corpus_keys = judged.select(F.explode(candidates).alias("key"))
    n_corpus_keys = corpus_keys.agg(F.approx_count_distinct("key")).first()[0]
    judged = judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    sizes = {r["verdict"]: r["count"] for r in rules.groupBy("verdict").count().collect()}
    for verdict in sorted(sizes):
        parts = math.ceil(sizes[verdict] / keys_per_cascade)
        keys = rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"))
        for part in range(parts):
            listed = keys.where(F.pmod(F.hash("key"), F.lit(parts)) == part)
            found = _first_listed(F.col("keys"), build_cascade(listed, corpus_keys, n_corpus_keys))
            judged = judged.withColumn("keys", candidates).withColumn("found", found)
            wins = F.coalesce(F.array_position("keys", F.col("found")) <= F.array_position("keys", F.col("rule")), F.col("found").isNotNull())
            judged = judged.select("page_id", "host", "path", F.when(wins, F.col("found")).otherwise(F.col("rule")).alias("rule"),
                                   F.when(wins, F.lit(verdict)).otherwise(F.col("verdict")).alias("verdict"))
            if parts > 1:
                judged = stored(judged, "judged-addresses")
    return judged


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deciding rule and verdict for the address of every page."""
    return judge_addresses(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
