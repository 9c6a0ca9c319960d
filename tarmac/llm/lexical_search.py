"""Find the documents whose words fit each of a set of queries best, by exact integer scores.

A task takes its documents in blocks. In a block every word of the queries has a
posting list with a sparse table over it, which tells the largest score that the
word gives to any document between two others. Summed over a query's words this
bounds a whole interval of documents. So the search takes the most promising
interval first, cuts it at the document where one word counts most, and ends when
no interval left can reach the best found. Documents lie in the order of their
length, as short ones score higher, which makes the bounds tight.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import LOWER, Texts, id_array, ids_of, run_hashes, texts_of
from tarmac.llm.storage import stored

#: Queries searched at once. More are searched in several passes, as every task holds the queries' words.
QUERIES_PER_PASS = 5000
#: Postings in a block about, and documents in an interval that is scored without cutting it further.
BLOCK_POSTINGS, SHORT_INTERVAL = 1 << 20, 128
#: Bytes that belong to a word: letters and digits, and all of every character outside ASCII.
IN_WORD = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])


def word_hashes(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every word, with A-Z lower-cased."""
    inside = np.zeros(len(t.data) + 2, bool)
    inside[1:-1] = IN_WORD[t.data]
    begins, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = t.bounds[1:-1][(t.bounds[1:-1] > 0) & (t.bounds[1:-1] < len(t.data))]
    begins[inner] = inside[inner + 1]
    closes[inner - 1] = inside[inner]
    starts = np.flatnonzero(begins)
    return np.searchsorted(t.bounds, starts, "right") - 1, run_hashes(LOWER[t.data], starts, np.flatnonzero(closes) + 1)


class Queries:
    """Queries as numbers of their words, with the hashes of all these words in order."""

    def __init__(self, texts: pa.Array) -> None:
        found = [(owner + t.first_row, hashes) for t in texts_of(texts) for owner, hashes in [word_hashes(t)]]
        owner, hashes = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.uint64)]) for i in range(2))
        self.words, number = np.unique(hashes, return_inverse=True)
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        self.queries = [np.unique(x, return_counts=True) for x in np.split(number, cuts)][:len(texts)]


class Block:
    """Posting lists of some documents, each word's in the order of the documents' length, with sparse tables."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, impacts: np.ndarray) -> None:
        order = np.argsort(lengths, kind="stable")
        self.ids, self.n = doc_ids[order], len(order)
        place = np.empty(self.n, np.int64)
        place[order] = np.arange(self.n)
        keys = words * self.n + np.repeat(place, sizes)
        order = np.argsort(keys)
        self.keys, self.impacts = keys[order], impacts[order]
        longest = int(np.bincount(words).max()) if len(words) else 1
        best = np.arange(len(keys), dtype=np.int32)
        self.tables = [best]
        for half in (1 << k for k in range(longest.bit_length() - 1)):
            other = np.append(best[half:], best[-half:])[:len(best)]
            best = np.where(self.impacts[other] > self.impacts[best], other, best)
            self.tables.append(best)
        self.tables = np.stack(self.tables)
        self.levels = np.frexp(np.arange(1, longest + 1))[1].astype(np.int64) - 1

    def bound(self, lo: np.ndarray, hi: np.ndarray, times: np.ndarray) -> tuple[int, int]:
        """The most that a document can score from the postings lo to hi of each word, and where one word adds most."""
        level = self.levels[hi - lo - 1]
        a, b = self.tables[level, lo], self.tables[level, hi - (1 << level)]
        best = np.where(self.impacts[b] > self.impacts[a], b, a)
        adds = self.impacts[best] * times
        return int(adds.sum()), int(best[adds.argmax()])

    def search(self, words: np.ndarray, times: np.ndarray, top: Top) -> None:
        """Offer ``top`` every document that can belong to it."""
        waiting: list[tuple] = []

        def add(first: int, last: int, base: np.ndarray, times: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> None:
            some = lo < hi
            if some.any():
                base, times, lo, hi = base[some], times[some], lo[some], hi[some]
                most, cut = self.bound(lo, hi, times)
                if most >= top.least:
                    heapq.heappush(waiting, (-most, first, last, cut, base, times, lo, hi))

        base = words * self.n
        add(0, self.n, base, times, np.searchsorted(self.keys, base), np.searchsorted(self.keys, base + self.n))
        while waiting and -waiting[0][0] >= top.least:
            _, first, last, cut, base, times, lo, hi = heapq.heappop(waiting)
            if last - first > SHORT_INTERVAL:
                middle = int(self.keys[cut] % self.n)
                at = np.searchsorted(self.keys, base + middle)
                after = np.searchsorted(self.keys, base + middle + 1)
                add(first, middle, base, times, lo, at)
                add(middle + 1, last, base, times, after, hi)
                first, last, lo, hi = middle, middle + 1, at, after
            sizes = hi - lo
            postings = np.repeat(lo - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.bincount(self.keys[postings] % self.n - first, self.impacts[postings] * np.repeat(times, sizes), last - first)
            top.offer(scores.astype(np.int64), self.ids[first:last])


class Top:
    """The best-scoring documents so far; of equal scores, those with the smaller ids."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def count_words(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(doc_id, length, words, times): a document's number of words, and which of ``words`` it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts_of(batch.column("text")):
                owner, hashes = word_hashes(t)
                at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                known = words[at] == hashes if len(words) else np.zeros(len(at), bool)
                found, times = np.unique(owner[known] * len(words) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(len(t) + 1) * len(words)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(t.first_row, len(t)), pa.array(np.bincount(owner, minlength=len(t))),
                    *(pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found % max(1, len(words)), times)),
                ], names=["doc_id", "length", "words", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, length long, words array<int>, times array<int>")


def _search(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    queries, item_ids = Queries(items.column("text")), items.column("item_id").combine_chunks()
    counted = stored(count_words(docs, queries.words), "word-counts")
    n_docs, n_words = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(queries.words), np.int64)
    for word, df in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [Top(k) for _ in queries.queries]
        for batch in batches:
            sizes = np.diff(batch.column("words").offsets.to_numpy())
            part = np.cumsum(sizes) // BLOCK_POSTINGS
            for lo, hi in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right")), strict=True):
                rows = batch.slice(lo, hi - lo)
                lengths, n = rows.column("length").to_numpy(), sizes[lo:hi]
                words, times = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
                norms = np.repeat(75 + 25 * lengths * n_docs // n_words, n)
                impacts = weights[words] * (1_000_000_000 * times // (1000 * times + 12 * norms))
                block = Block(ids_of(rows.column("doc_id")), lengths, n, words, impacts)
                for (words, times), top in zip(queries.queries, tops, strict=True):
                    block.search(words, times, top)
        found = [len(top.ids) for top in tops]
        number = np.repeat(np.arange(len(tops)), found)
        yield pa.RecordBatch.from_arrays([
            pa.array(number), item_ids.take(pa.array(number)), *(f(np.concatenate([np.zeros(0, np.int64), *x])) for f, x in (
                (id_array, [top.ids for top in tops]), (pa.array, [top.scores for top in tops])))],
            names=["query", "item_id", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return counted.where(F.size("words") > 0).mapInArrow(run, "query long, item_id long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each item (item_id, text).

    Words are runs of letters and digits (any character outside ASCII counts as a letter), with A-Z lower-cased.
    A word scores more the rarer it is in the corpus and the more often it is in a document, less in long ones;
    each repeat in the item counts. Returns item_id, rank (from 1), doc_id and score, only for scores above 0;
    equal scores are ranked by doc_id, missing ids last. Items or documents without words are in no result.
    Every row is an item or document of its own, also with a repeated id; other columns are not read.
    """
    items = stored(items.select(F.col("item_id").cast("long").alias("item_id"), "text"), "queries")
    passes = max(1, math.ceil(items.count() / queries_per_pass))
    parts = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow() for i in range(passes)]
    return reduce(DataFrame.unionByName, [_search(docs, part.combine_chunks(), k) for part in parts])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that each benchmark item's words fit best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
