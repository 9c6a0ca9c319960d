"""Remove long passages that documents repeat from earlier ones, word for word.

Every document is both reference and suspect. As reference it is cut into
blocks of half a passage's length, side by side; as suspect it is probed with
every run of as many words. Any repeated passage holds a whole block of the
earlier document, so a probe that meets no block rules its surroundings out.
Around each hit all runs of a full passage's length are compared, which extends
the hit to exactly the words that are repeated.

Documents lie in parts. A part sends other tasks only its distinct hashes, so a
passage that a third of all documents share costs each part one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.spans import id_array, ids_of, pack_planes, pack_sorted, texts_of, unpack_planes, unpack_sorted, windows

PASSAGE_WORDS = 50
_LOW = np.uint64(0xFFFFFFFF)


def _short(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, low half) of each hash; together they stand for it while candidates are sought."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets), hashes & _LOW


def _by_bucket(bucket: np.ndarray, buckets: int) -> list[slice]:
    borders = np.searchsorted(bucket, np.arange(buckets + 1))
    return [slice(a, b) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True)]


def _probes(table: pa.Table, block: int, buckets: int) -> pa.Table:
    """What a part sends out: its blocks, all its probes, and the probes it holds more than once."""
    probes, blocks = [], []
    for t in texts_of(table["text"]):
        at, text, hashes = windows(t, block)
        first = np.searchsorted(text, text)
        bucket, low = _short(hashes, buckets)
        key = bucket << np.uint64(32) | low
        probes.append(key)
        blocks.append(key[(at - at[first]) % block == 0])
    none = np.zeros(0, np.uint64)
    probe, count = np.unique(np.concatenate([none, *probes]), return_counts=True)
    columns = (probe, np.unique(np.concatenate([none, *blocks])), probe[count > 1])
    cuts = [_by_bucket(x >> np.uint64(32), buckets) for x in columns]
    part = table["part"][0].as_py()
    rows = [(b, part, *(pack_sorted((x[c[b]] & _LOW).astype(np.uint32)) for x, c in zip(columns, cuts, strict=True)))
            for b in range(buckets) if cuts[0][b].stop > cuts[0][b].start]
    return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True) if rows else [[]] * 5, (
        pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
        names=["bucket", "part", "probes", "blocks", "again"])


def _hits(table: pa.Table) -> pa.Table:
    """For one bucket: the probes of each part that meet a block and occur elsewhere too."""
    probes, blocks, again = ([unpack_sorted(x, np.uint32) for x in table[c].to_pylist()] for c in ("probes", "blocks", "again"))
    values, count = np.unique(np.concatenate([*probes, *again]), return_counts=True)
    hit = np.intersect1d(values[count > 1], np.concatenate(blocks))
    found = [(p, np.intersect1d(x, hit, assume_unique=True)) for p, x in zip(table["part"].to_pylist(), probes, strict=True)]
    found = [(p, x) for p, x in found if len(x)]
    return pa.Table.from_arrays([pa.array([p for p, _ in found], pa.int32()),
                                 pa.array([table["bucket"][0].as_py()] * len(found), pa.int32()),
                                 pa.array([pack_sorted(x) for _, x in found], pa.binary())], names=["part", "bucket", "hits"])


def _first_seen(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash with the smallest document that has it."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    return hashes[new], docs[new]


def _passages(table: pa.Table, replies: pa.Table, block: int, width: int, buckets: int) -> pa.Table:
    """For one part: the full-length runs around its hits, each with the smallest document of the part."""
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        unpack_sorted(x, np.uint32).astype(np.uint64) | np.uint64(b << 32)
        for b, x in zip(replies["bucket"].to_pylist(), replies["hits"].to_pylist(), strict=True))]))
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if len(known):
        ids = ids_of(table["doc_id"])
        for t in texts_of(table["text"]):
            at, _, short = windows(t, block)
            bucket, low = _short(short, buckets)
            key = bucket << np.uint64(32) | low
            hit = at[known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key]
            at, text, full = windows(t, width)
            near = np.searchsorted(hit, at + width - block, "right") > np.searchsorted(hit, at)
            hashes.append(full[near])
            docs.append(ids[t.first_row + text[near]])
    h, d = _first_seen(np.concatenate(hashes), np.concatenate(docs))
    bucket = h >> np.uint64(32) & _LOW
    bucket = bucket * np.uint64(buckets) >> np.uint64(32)
    cuts = _by_bucket(bucket, buckets)
    rows = [(b, c) for b, c in enumerate(cuts) if c.stop > c.start]
    part = table["part"][0].as_py() if len(table) else 0
    return pa.Table.from_arrays([
        pa.array([b for b, _ in rows], pa.int32()), pa.array([part] * len(rows), pa.int32()),
        pa.array([pack_sorted(h[c]) for _, c in rows], pa.binary()), pa.array([pack_planes(d[c]) for _, c in rows], pa.binary())],
        names=["bucket", "part", "hashes", "docs"])


def _earlier(table: pa.Table) -> pa.Table:
    """For one bucket: the runs of each part that an earlier document of another part has as well."""
    parts = table["part"].to_pylist()
    hashes = [unpack_sorted(x, np.uint64) for x in table["hashes"].to_pylist()]
    docs = [unpack_planes(x, np.int64) for x in table["docs"].to_pylist()]
    every, first = _first_seen(np.concatenate(hashes), np.concatenate(docs))
    found = []
    for part, h, d in zip(parts, hashes, docs, strict=True):
        smallest = first[np.searchsorted(every, h)]
        late = smallest < d
        if late.any():
            found.append((part, pack_sorted(h[late]), pack_planes(smallest[late])))
    return pa.Table.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                names=["part", "hashes", "docs"])


def _cut(table: pa.Table, replies: pa.Table, width: int) -> pa.Table:
    """For one part: every document without the words that an earlier one has in a run of full length."""
    ids = ids_of(table["doc_id"])
    runs, mine, texts = [], [], []
    for t in texts_of(table["text"]):
        at, text, full = windows(t, width)
        runs.append(full)
        mine.append(ids[t.first_row + text])
        texts.append((t, at))
    none, no_doc = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, first = _first_seen(np.concatenate([none, *runs, *(unpack_sorted(x, np.uint64) for x in replies["hashes"].to_pylist())]),
                               np.concatenate([no_doc, *mine, *(unpack_planes(x, np.int64) for x in replies["docs"].to_pylist())]))
    out = []
    for (t, at), full, docs in zip(texts, runs, mine, strict=True):
        late = at[first[np.searchsorted(every, full)] < docs]
        starts, _, bounds = t.words()
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, late, 1)
        np.add.at(depth, late + width, -1)
        kept = np.cumsum(depth[:-1]) == 0
        for i in range(len(t)):
            own = kept[bounds[i]:bounds[i + 1]]
            words = t.data[t.bounds[i]:t.bounds[i + 1]].tobytes().split()
            if not own.all():
                words = [w for w, k in zip(words, own.tolist(), strict=True) if k]
            out.append((len(own), len(own) - len(words), b" ".join(words).decode()))
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.Table.from_arrays([id_array(ids), *(pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds))],
                                names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Remove each word that lies in a run of ``width`` words which also starts in a document with a smaller doc_id.

    Takes doc_id and text; returns doc_id, n_words, n_removed and kept_text, the remaining words joined by
    single spaces. Runs are judged on the input, not on what is left. Words are what ASCII white space
    parts, compared as they are. A null or empty text, or one shorter than a run, loses nothing; rows
    that share a doc_id count as one document for the comparison and are returned one by one. Rows without
    a doc_id do too, as the last document.
    """
    spark, block = docs.sparkSession, width // 2
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.col("doc_id").cast("long")
    parts = docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.pmod(F.xxhash64(doc_id), F.lit(2 * buckets)).cast("int").alias("part")).groupBy("part")
    hits = parts.applyInArrow(lambda table: _probes(table, block, buckets),
                              "bucket int, part int, probes binary, blocks binary, again binary") \
        .groupBy("bucket").applyInArrow(_hits, "part int, bucket int, hits binary")
    earlier = parts.cogroup(hits.groupBy("part")).applyInArrow(
        lambda table, replies: _passages(table, replies, block, width, buckets), "bucket int, part int, hashes binary, docs binary") \
        .groupBy("bucket").applyInArrow(_earlier, "part int, hashes binary, docs binary")
    return parts.cogroup(earlier.groupBy("part")).applyInArrow(
        lambda table, replies: _cut(table, replies, width), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with repeated passages removed, the rest given by its digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
