"""Pack tokenized documents into fixed-length training sequences with a controlled mix of sources.

Each source is a queue of tokens. A scheduler of the deficit round-robin kind
serves the queues in slots of ``quantum`` tokens: a queue gains credit in
proportion to its target share and is served whenever a slot's worth has
gathered, so what a window could not give a source is made up in the next ones.
The order of service has a closed form, hence every task places its own
documents without knowing the others: the only data brought together are the
token totals per source.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import LOWER, Texts, id_array, ids_of, run_hashes, texts_of
from tarmac.llm.storage import stored

SEQUENCE_TOKENS = 4096
QUANTUM = 256
#: Sources without a target share are dealt to at most this many queues, which bounds the table of totals.
QUEUES = 4096
#: Distinct chunks whose ids a worker remembers.
REMEMBERED = 1_000_000

_OTHER, _LETTER, _MARK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~|"]] = _MARK


class WordTokenizer:
    """Token ids of texts, encoding each distinct piece of text once.

    For tokenizers that drop white space and never join letters with
    punctuation: a text's ids are then those of its chunks in a row. Chunks are
    runs of letters or of punctuation; anything else stays whole between spaces,
    and texts that may hold special tokens are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends_word = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.ends_word[i] = token.endswith("</w>")
        self.forget()

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.starts = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)
        self.used = 0

    def _chunks(self, t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, simple, first): chunk spans, whether each is one run of one kind, first chunk per text."""
        starts, ends, _ = t.words()
        d = t.data
        kind = _KIND[d]
        wide = np.flatnonzero(d[:-1] == 0xC3)
        wide = wide[(d[wide + 1] != 0x97) & (d[wide + 1] != 0xB7)]
        kind[wide] = kind[wide + 1] = _LETTER  # Latin letters with accents; not the signs for times and divided by
        cuts = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
        inside = np.searchsorted(starts, cuts, "right") - 1
        cuts = cuts[(inside >= 0) & (cuts > starts[inside]) & (cuts < ends[inside])] if len(starts) else cuts[:0]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        odd = np.concatenate([[0], np.cumsum(kind == _OTHER)])
        return starts, ends, odd[starts] == odd[ends], np.searchsorted(starts, t.bounds)

    def _learn(self, keys: list[int], chunks: list[str], simple: np.ndarray) -> None:
        found: list[np.ndarray | None] = [None] * len(chunks)
        if plain := np.flatnonzero(simple).tolist():
            ids = np.array(self.tokenizer.encode(" ".join(chunks[i] for i in plain), add_special_tokens=False).ids, np.uint32)
            for i, part in zip(plain, np.split(ids, np.flatnonzero(self.ends_word[ids])[:-1] + 1), strict=True):
                found[i] = part
        if rest := np.flatnonzero(~simple).tolist():
            for i, e in zip(rest, self.tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False),
                            strict=True):
                found[i] = np.array(e.ids, np.uint32)
        sizes = np.array([len(x) for x in found], np.int64)
        at, n = len(self.number), len(keys)
        while at + n + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while self.used + int(sizes.sum()) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.starts[at:at + n + 1] = self.used + np.concatenate([[0], np.cumsum(sizes)])
        self.ids[self.used:self.used + int(sizes.sum())] = np.concatenate(found)
        self.used += int(sizes.sum())
        self.number.update(zip(keys, range(at, at + n), strict=True))

    def encode(self, t: Texts) -> list[np.ndarray]:
        """The ids of each text of the run."""
        if len(self.number) > REMEMBERED:
            self.forget()
        starts, ends, simple, first = self._chunks(t)
        if not len(starts):
            return [np.zeros(0, np.uint32)] * len(t)
        hashes = run_hashes(LOWER[t.data], starts, ends)
        unique, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        keys = unique.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.number]
        if new:
            at = where[new]
            raw = t.data.tobytes()
            self._learn([keys[i] for i in new],
                        [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)],
                        simple[at])
        number = np.fromiter(map(self.number.__getitem__, keys), np.int64, len(keys))[back]
        begin, size = self.starts[number], self.starts[number + 1] - self.starts[number]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(total[-1]) - np.repeat(total[:-1] - begin, size)]
        parts = [ids[total[a]:total[b]] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        special = np.flatnonzero((t.data[:-1] == ord("<")) & (t.data[1:] == ord("|")))
        for i in np.unique(np.searchsorted(t.bounds, special, "right") - 1).tolist():
            text = t.data[t.bounds[i]:t.bounds[i + 1]].tobytes().decode("utf-8", "replace")
            parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return parts


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, named: Sequence[str] = ()) -> DataFrame:
    """(doc_id, queue, part, at, n, ids): each document's ids, ending in ``end_id``, and its place in its queue.

    ``part`` is the task that read the document and ``at`` the number of tokens that
    this task gave the same queue before it. ``ids`` holds little-endian 32-bit ids.
    Each of the ``named`` sources has a queue of its own, after those of all others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _tokenizer(tokenizer_path), TaskContext.get().partitionId()
        given: dict[int, int] = {}
        for batch in batches:
            doc_ids, queues = batch.column("doc_id"), batch.column("queue").to_pylist()
            for t in texts_of(batch.column("text")):
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode(t)]
                at = []
                for queue, x in zip(queues[t.first_row:t.first_row + len(t)], ids, strict=True):
                    at.append(given.get(queue, 0))
                    given[queue] = at[-1] + len(x)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.slice(t.first_row, len(t)),
                    pa.array(queues[t.first_row:t.first_row + len(t)], pa.int32()),
                    pa.array([part] * len(t), pa.int32()), pa.array(at, pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                ], names=["doc_id", "queue", "part", "at", "n", "ids"])

    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    queue = F.pmod(F.xxhash64(source), F.lit(QUEUES)).cast("int")
    if named:
        place = F.array_position(F.lit(list(named)), source).cast("int")
        queue = F.when(place > 0, place - 1 + QUEUES).otherwise(queue)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), queue.alias("queue"), F.col("text"))
    return rows.mapInArrow(run, "doc_id long, queue int, part int, at long, n long, ids binary")


class Schedule:
    """Where each token of each queue lies in the one packed stream.

    A queue with n tokens has n // quantum full slots. Slot k of a queue with
    weight w is due at (2k + 1) / w; slots are served in the order they fall
    due. What is left of the queues, less than a slot each, follows at the end.
    """

    def __init__(self, totals: dict[int, int], weights: dict[int, float] | None, quantum: int) -> None:
        self.quantum = quantum
        self.queues = np.array(sorted(totals), np.int64)
        n = np.array([totals[q] for q in self.queues.tolist()], np.int64)
        self.slots, rest = n // quantum, n % quantum
        share = np.array([(weights or totals).get(q, 0) for q in self.queues.tolist()], float)
        self.weight = np.maximum(1, np.round(share / max(share.max(initial=0), 1e-300) * (1 << 20))).astype(np.int64)
        self.tail = int(self.slots.sum()) * quantum + np.cumsum(rest) - rest

    def rank(self, s: np.ndarray, k: np.ndarray) -> np.ndarray:
        """How many slots are served before slot ``k`` of queue number ``s``."""
        before, w = k.copy(), self.weight[s]
        for t in range(len(self.queues)):
            due = (2 * k + 1) * self.weight[t] - (t > s)
            before += np.where(s == t, 0, np.minimum(self.slots[t], (due + w) // (2 * w)))
        return before

    def pieces(self, queue: np.ndarray, start: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Cut documents at ``start`` of their queue: (document, start in it, length, place in the stream) per piece."""
        q = self.quantum
        s = np.searchsorted(self.queues, queue)
        first, last = start // q, (start + n - 1) // q
        count = last - first + 1
        doc = np.repeat(np.arange(len(n)), count)
        k = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[doc]
        a, b = np.maximum(k * q, start[doc]), np.minimum((k + 1) * q, (start + n)[doc])
        full = k < self.slots[s[doc]]
        place = np.where(full, 0, self.tail[s[doc]] + a - self.slots[s[doc]] * q)
        place[full] = self.rank(s[doc][full], k[full]) * q + a[full] % q
        over = np.flatnonzero(place // length != (place + b - a - 1) // length)  # leftovers may lie across a border
        border = (place[over] // length + 1) * length - place[over]
        doc, a2, place = (np.concatenate([x, y]) for x, y in
                          ((doc, doc[over]), (a, a[over] + border), (place, place[over] + border)))
        b = np.concatenate([b, b[over]])
        b[over] = a[over] + border
        order = np.lexsort((a2, doc))
        doc, a, b, place = doc[order], a2[order], b[order], place[order]
        joined = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + (b - a)[:-1])
                                                | (place[1:] % length == 0)]))
        return doc[joined], (a - start[doc])[joined], np.add.reduceat(b - a, joined), place[joined]


def pack_sequences(docs: DataFrame, tokenizer_path: str, end_id: int = 2, sequence_tokens: int = SEQUENCE_TOKENS,
                   quantum: int = QUANTUM, proportions: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents (doc_id, source, text) into sequences of exactly ``sequence_tokens`` tokens, but for the last.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids (little-endian
    32-bit), doc_tokens, sequence_id and offset in the sequence. Every id of every document lies in
    exactly one piece. ``proportions`` gives sources their share of the tokens of each window while
    they last, and sources it leaves out come last; without it each source is spread evenly over all windows.
    A null source goes by the name ''.

    A null or empty text is the end token alone; a null source is a source of its own; an empty table
    gives no pieces. Every row is packed, also one without a doc_id or with a repeated one. ``quantum`` must divide ``sequence_tokens``.
    """
    if sequence_tokens % quantum:
        raise ValueError("quantum must divide sequence_tokens")
    tokens = stored(tokenize(docs, tokenizer_path, end_id, list(proportions or {})), "tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")
    parts = stored(parts.select("queue", "part", "n", earlier.alias("base")), "queue-parts")
    totals = {r["queue"]: r["n"] for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    schedule = Schedule(totals, {QUEUES + i: share for i, share in enumerate((proportions or {}).values())}, quantum)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_ids = batch.column("ids"), ids_of(batch.column("doc_id"))
            start, n, queue = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "queue"))
            for lo in range(0, len(n), 512):
                hi = min(len(n), lo + 512)
                doc, a, size, place = schedule.pieces(queue[lo:hi], start[lo:hi], n[lo:hi], sequence_tokens)
                raw = [x.as_buffer().to_pybytes() for x in ids.slice(lo, hi - lo)]
                cut = [raw[d][4 * x:4 * (x + m)] for d, x, m in zip(doc.tolist(), a.tolist(), size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    id_array(doc_ids[lo:hi][doc]), pa.array(a), pa.array(size), pa.array(cut, pa.binary()),
                    pa.array(n[lo:hi][doc]), pa.array(place // sequence_tokens), pa.array(place % sequence_tokens),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = tokens.join(parts.select("queue", "part", "base"), ["queue", "part"]) \
        .select("doc_id", "queue", (F.col("base") + F.col("at")).alias("start"), "n", "ids")
    return placed.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
