"""Group documents whose sets of word shingles are alike, down to the last link.

One hash function orders all shingles, and a document retains its lowest few.
Documents that retain a value form that value's inverted list. Alike documents
share most of what they retain, so each needs to appear only in the lists of its
rarest values. Within a list, two documents' sketches make up the sketch of their
union, which estimates how alike they are. Only what is likely alike makes up a
neighbourhood, so a phrase that many documents share brings none of them
together; in a neighbourhood, full shingle sets decide.

Documents with equal sets are one class, whatever their number. Long lists and
large neighbourhoods are compared block by block, and a block reports only which
of its documents belong together, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.spans import LOWER, Texts, mix, pack_sorted, run_hashes, texts_of, unpack_sorted
from tarmac.llm.storage import stored
from tarmac.operators.graph import connected_components

RETAINED = 32
#: Of the values that two documents at the least similarity retain, this share is common to both but for one pair in a
#: million: of 32 values, each common with probability 0.8, fewer than 14 are so with probability 1.2e-6.
COMMON_SHARE = 14 / 32
#: Documents per block of a list or neighbourhood; two blocks are compared at a time.
BLOCK = 400
#: Pairs of sketches that are merged at once.
_PAIRS = 1 << 15
_NO_VALUE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(t: Texts, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles, A-Z in lower case.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    t = Texts(LOWER[t.data], t.bounds, t.first_row)
    starts, ends, first = t.words()
    hashes = run_hashes(t.data, starts, ends)
    at = np.arange(len(starts))
    end = np.minimum(at + words, np.repeat(first[1:], np.diff(first)))
    runs = run_hashes(hashes, at, end)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield np.unique(runs[a:max(b - words + 1, min(a + 1, b))])


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts_of(batch.column("text")):
            sets = list(shingle_sets(t, words))
            digests = [[int(f(x, dtype=np.uint64)) if len(x) else 0 for x in sets]
                       for f in (lambda x, dtype: np.sum(x, dtype=dtype), lambda x, dtype: np.sum(mix(x ^ dtype(77)), dtype=dtype))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(t.first_row, len(t)), pa.array([len(x) for x in sets], pa.int64()),
                *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in digests),
                pa.array([x[:RETAINED].view(np.int64) for x in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "retained"])


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts_of(batch.column("text")):
            rest = [batch.column(c).slice(t.first_row, len(t)) for c in ("id", "area", "blocks", "block")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array([pack_sorted(x) for x in shingle_sets(t, words)], pa.binary())],
                                             names=["id", "area", "blocks", "block", "shingles"])


def likely_alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether enough of the lowest values of each two documents' union are common to both.

    Takes one sketch a row, filled up with ``_NO_VALUE``. Of documents that retain all they have, the estimate is exact.
    """
    out = np.zeros(len(a), bool)
    for k in range(0, len(a), _PAIRS):
        both = np.sort(np.concatenate([a[k:k + _PAIRS], b[k:k + _PAIRS]], axis=1), axis=1)
        real, common = both != _NO_VALUE, np.zeros(both.shape, bool)
        common[:, 1:] = both[:, 1:] == both[:, :-1]
        lowest = real & (np.cumsum(~common, axis=1) <= RETAINED)
        out[k:k + _PAIRS] = (lowest & common).sum(1) >= COMMON_SHARE * (lowest & ~common).sum(1)
    return out


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` with the groups of each a and b made one; every member points to the smallest of its group."""
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def _likely_groups(table: pa.Table) -> pa.Table:
    """For some inverted lists: each document with the smallest one that likely links lead to."""
    ids, doc = np.unique(table["id"].to_numpy(), return_inverse=True)
    keys = [table[c].to_numpy() for c in ("value", "low", "high")]
    order = np.lexsort(keys)
    new = np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
    borders = np.concatenate([[0], np.flatnonzero(new) + 1, [len(order)]])
    end = np.repeat(borders[1:], np.diff(borders))

    retained = table["retained"].combine_chunks()
    size = retained.value_lengths().to_numpy()
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    sketch = np.full((len(ids), RETAINED), _NO_VALUE)
    sketch[np.repeat(doc, size), place] = retained.flatten().to_numpy().view(np.uint64)

    doc, root = doc[order], np.arange(len(ids))
    at, step = np.arange(len(order)), 1
    while len(at := at[at + step < end[at]]):
        a, b = doc[at], doc[at + step]
        apart = root[a] != root[b]  # what belongs together already needs no estimate
        a, b = a[apart], b[apart]
        alike = likely_alike(sketch[a], sketch[b])
        root, step = join_roots(root, a[alike], b[alike]), step + 1
    joined = root != np.arange(len(ids))
    return pa.Table.from_arrays([pa.array(ids[root[joined]]), pa.array(ids[joined])], names=["src", "dst"])


def _with_each_block(rows: DataFrame) -> DataFrame:
    """Each row once for every block that its own one is compared with; ``low`` and ``high`` name the two."""
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def _incidence(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set, one column per value that at least two sets have."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    kept = count[column] > 1
    table = np.zeros((len(sets), int((count > 1).sum())), np.float32)
    table[owner[kept], number[column[kept]]] = 1
    return table


def _common(sets: list[np.ndarray], columns: int = 1 << 13) -> np.ndarray:
    """How many values each two sets have in common. Values are taken by ranges, so that memory stays bounded."""
    total = np.zeros((len(sets), len(sets)), np.float32)
    pieces = max(1, sum(map(len, sets)) // (2 * columns))
    borders = [np.uint64(i * ((1 << 64) // pieces)) for i in range(1, pieces)]
    cuts = [[0, *np.searchsorted(x, np.array(borders, np.uint64)).tolist(), len(x)] for x in sets]
    for k in range(pieces):
        table = _incidence([x[c[k]:c[k + 1]] for x, c in zip(sets, cuts, strict=True)])
        total += table @ table.T
    return total


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """For two blocks of a neighbourhood: each document with the smallest one that links lead to."""
    ids = table["id"].to_numpy()
    sets = [unpack_sorted(x, np.uint64) for x in table["shingles"].to_pylist()]
    retained = [x[:RETAINED] for x in sets]
    least = np.array([math.ceil(COMMON_SHARE * len(x)) for x in retained])
    likely = _common(retained) >= np.minimum(least[:, None], least[None, :])
    np.fill_diagonal(likely, False)
    own = np.flatnonzero(likely.any(1))
    ids, out = ids[own], pa.schema([("src", pa.int64()), ("dst", pa.int64())])
    if not len(own):
        return out.empty_table()
    common = np.rint(_common([sets[i] for i in own])).astype(np.int64)
    size = np.array([len(sets[i]) for i in own])
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(linked, True)
    order = np.argsort(ids)
    ids, linked = ids[order], linked[order][:, order]
    root = np.arange(len(ids))
    while True:
        smaller = np.where(linked, root[None, :], len(ids)).min(1)
        smaller = smaller[smaller]
        if (smaller == root).all():
            break
        root = smaller
    joined = root != np.arange(len(ids))
    return pa.Table.from_arrays([pa.array(ids[root[joined]]), pa.array(ids[joined])], schema=out)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` of their union, and follow the links.

    Takes doc_id and text; returns doc_id, n_shingles, component_id (the smallest doc_id that links lead
    to, itself included) and kept, true for one document of each group. ``percent`` must be 80 or more,
    for which the search is made. Null and empty texts have no shingles and are linked with nothing.
    Rows with the same doc_id are one document. A row without a doc_id joins a group only as an exact copy,
    and then isn't kept.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(rows.mapInArrow(lambda b: _sketch(b, words),
                                   "doc_id long, n_shingles long, digest_a long, digest_b long, retained array<long>"), "sketches")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = stored(found.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.any_value("retained").alias("retained")), "classes")

    lists = classes.where("id IS NOT NULL").select("id", F.size("retained").alias("m"), F.explode("retained").alias("value"))
    shared = lists.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    places = F.col("m") - F.ceil(F.col("m") * COMMON_SHARE) + 1 - (F.col("m") - F.size("values"))
    rare = lists.join(shared, "value").groupBy("id", "m") \
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values")).where(places > 0) \
        .select("id", F.explode(F.slice("values", F.lit(1), places.cast("int"))).alias("v")).select("id", "v.value")
    rare = stored(rare, "lists")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    heads = rare.groupBy("value").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("members")) \
        .where("n > 1").groupBy("n", "first", "members").agg(F.min("value").alias("value"))  # lists of the same documents count once
    listed = rare.join(heads.select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "value") \
        .join(classes.select("id", "retained"), "id").withColumn("block", block)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    likely = stored(_with_each_block(listed).select("id", "retained", "value", "low", "high")
                    .groupBy(F.pmod(F.xxhash64("value", "low", "high"), F.lit(tasks)))
                    .applyInArrow(_likely_groups, "src long, dst long").distinct(), "likely")
    members = likely.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    areas = stored(connected_components(members, likely).withColumnRenamed("component", "area"), "areas")

    blocks = areas.groupBy("area").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = areas.join(blocks, "area").withColumn("block", block)
    # How many documents have neighbours grows with the corpus, so they are merged with the texts, not broadcast.
    sets = placed.hint("merge").join(rows.withColumnRenamed("doc_id", "id"), "id").select("id", "area", "blocks", "block", "text") \
        .mapInArrow(lambda b: _full_sets(b, words), "id long, area long, blocks int, block int, shingles binary")
    links = stored(_with_each_block(sets).select("id", "shingles", "area", "low", "high").groupBy("area", "low", "high")
                   .applyInArrow(lambda t: _linked(t.select(["id", "shingles"]), percent), "src long, dst long"), "links")
    joined = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)

    groups = classes.select(*same, "id").join(joined, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of near-duplicates, judged by shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
