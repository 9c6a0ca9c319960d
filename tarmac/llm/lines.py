"""Drop lines that an earlier document has already, alike but for one word at most.

Two lines are nearly equal when one word replaced, added or left out turns one
into the other. Such lines agree once the right word is deleted, so every line
is looked up by all its variants with one word less. Equal lines are settled
first; of each, only the earliest goes into that search. What shares a variant
is then compared by place and length, which confirms an edit of one word.

Documents lie in parts, and a part sends out each hash once however often it
holds the line, so a line that a third of all documents share stays cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.spans import (Texts, ids_of, mix, pack_planes, pack_sorted, powers, run_hashes, texts_of, unpack_planes,
                              unpack_sorted)

#: Shorter lines go only if equal; with five words, one edit leaves lines four fifths alike.
MIN_WORDS = 5
_PART = "__line_part"
_MESSAGES = f"bucket int, {_PART} int, kind int, hashes binary, docs binary"
#: Kinds of message: equal lines; variants; confirmed edits.
_EQUAL, _VARIANT, _EDIT = 0, 1, 2
#: The last two bits of a confirmed edit's hash: a word replaced, the shorter line, the longer line.
_REPLACED, _SHORTER, _LONGER = 0, 1, 2
_ROLE = np.uint64(3)


class _Lines:
    """The lines of a run of texts: where they begin, which have words, the hashes of those and whether they are long enough for edits."""

    def __init__(self, t: Texts, min_words: int) -> None:
        breaks = np.flatnonzero(t.data == 10) + 1
        begin = np.unique(np.concatenate([t.bounds[:-1], breaks[breaks < len(t.data)]]))
        starts, ends, _ = t.words()
        self.first = np.searchsorted(starts, begin)
        self.end = np.append(self.first[1:], len(starts))
        self.filled = np.flatnonzero(self.end > self.first)
        self.long = (self.end - self.first)[self.filled] >= min_words
        self.begin, self.text = begin, np.searchsorted(t.bounds, begin, "right") - 1
        self.words = run_hashes(t.data, starts, ends)
        self.hash = run_hashes(self.words, self.first[self.filled], self.end[self.filled])

    def without_each_word(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, word's place, hash without that word) for every word of ``lines``, given as places in ``filled``."""
        a, b = self.first[self.filled[lines]], self.end[self.filled[lines]]
        line = np.repeat(np.arange(len(lines)), b - a)
        place = np.arange(len(line)) - np.repeat(np.cumsum(b - a) - (b - a), b - a)
        up, down = powers(len(self.words) + 2)
        total = np.concatenate([[np.uint64(0)], np.cumsum((self.words + np.uint64(1)) * up[:len(self.words)], dtype=np.uint64)])
        s, e = a[line], b[line]
        rest = (total[s + place] - total[s]) * down[s] + (total[e] - total[s + place + 1]) * down[s + 1]
        return lines[line], place, mix(rest + (e - s - 1).astype(np.uint64))


def _send(table: pa.Table, kind: int, hashes: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    """Messages to the buckets: each distinct hash with the smallest document that has it, for edits also with the largest."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    largest = docs[np.append(new[1:], len(docs))[:len(new)] - 1]
    hashes, docs = hashes[new], docs[new]
    ahead = largest - docs  # mostly zero, which compresses well
    borders = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1)).tolist()
    cuts = [(b, slice(x, y)) for b, (x, y) in enumerate(zip(borders[:-1], borders[1:], strict=True)) if y > x]
    part = table[_PART][0].as_py() if len(table) else 0
    return _rows([(b, part, kind, pack_sorted(hashes[c]), pack_planes(docs[c]) + (pack_planes(ahead[c]) if kind == _EDIT else b""))
                  for b, c in cuts])


def _rows(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.Table.from_arrays([pa.array([x[i] for x in rows], k) for i, k in enumerate(kinds)],
                                names=["bucket", _PART, "kind", "hashes", "docs"])


def _told(replies: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """All (hash, document) pairs of one kind that the buckets sent back, in the order of hashes."""
    rows = [(h, d) for k, h, d in zip(*(replies[c].to_pylist() for c in ("kind", "hashes", "docs")), strict=True) if k == kind]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(unpack_sorted(h, np.uint64) for h, _ in rows)])
    docs = np.concatenate([np.zeros(0, np.int64), *(unpack_planes(d, np.int64) for _, d in rows)])
    order = np.argsort(hashes)
    return hashes[order], docs[order]


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each hash is known, its place among the known)."""
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[at] == hashes, at


def _equal_lines(table: pa.Table, min_words: int, buckets: int) -> pa.Table:
    ids = ids_of(table["doc_id"])
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for t in texts_of(table["text"]):
        lines = _Lines(t, min_words)
        hashes.append(lines.hash)
        docs.append(ids[t.first_row + lines.text[lines.filled]])
    return _send(table, _EQUAL, np.concatenate(hashes), np.concatenate(docs), buckets)


def _earliest_lines(table: pa.Table, replies: pa.Table, min_words: int):
    """Each run of texts with its lines, and which of them are the first of their kind anywhere."""
    ids, (known, _) = ids_of(table["doc_id"]), _told(replies, _EQUAL)
    seen = np.zeros(0, np.uint64)
    runs = [(t, _Lines(t, min_words)) for t in texts_of(table["text"])]
    every = np.concatenate([np.zeros(0, np.uint64), *(x.hash for _, x in runs)])
    docs = np.concatenate([np.zeros(0, np.int64), *(ids[t.first_row + x.text[x.filled]] for t, x in runs)])
    order = np.lexsort((np.arange(len(every)), docs, every))
    seen = every[order]
    first = np.zeros(len(every), bool)
    first[order[np.concatenate([[True], seen[1:] != seen[:-1]])[:len(order)]]] = True
    first &= ~_find(known, every)[0]
    at = 0
    for t, lines in runs:
        yield t, lines, first[at:at + len(lines.hash)], docs[at:at + len(lines.hash)]
        at += len(lines.hash)


def _variants(table: pa.Table, replies: pa.Table, min_words: int, buckets: int) -> pa.Table:
    """Half hashes of every earliest line and of its variants; ``docs`` holds those that the part has more than once."""
    found = [np.zeros(0, np.uint64)]
    for _, lines, first, _ in _earliest_lines(table, replies, min_words):
        own = np.flatnonzero(first & lines.long)
        found += [lines.hash[own], lines.without_each_word(own)[2]]
    key, count = np.unique(_short(np.concatenate(found), buckets), return_counts=True)
    again = key[count > 1]
    part = table[_PART][0].as_py() if len(table) else 0
    cuts, more = (np.searchsorted(x >> np.uint64(32), np.arange(buckets + 1)).tolist() for x in (key, again))
    low = lambda x: pack_sorted((x & np.uint64(0xFFFFFFFF)).astype(np.uint32))
    return _rows([(b, part, _VARIANT, low(key[cuts[b]:cuts[b + 1]]), low(again[more[b]:more[b + 1]]))
                  for b in range(buckets) if cuts[b + 1] > cuts[b]])


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _edits(table: pa.Table, replies: pa.Table, min_words: int, buckets: int) -> pa.Table:
    """For lines with a shared variant: hashes that only lines one edit apart have in common."""
    known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        unpack_sorted(h, np.uint32).astype(np.uint64) | np.uint64(b << 32)
        for b, k, h in zip(*(replies[c].to_pylist() for c in ("bucket", "kind", "hashes")), strict=True) if k == _VARIANT)]))
    hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, lines, first, doc in _earliest_lines(table, replies, min_words):
        own = np.flatnonzero(first & lines.long)
        whole = own[_find(known, _short(lines.hash[own], buckets))[0]]
        line, place, less = lines.without_each_word(own)
        hit = _find(known, _short(less, buckets))[0]
        line, place, less = line[hit], place[hit], less[hit]
        size = (lines.end - lines.first)[lines.filled[line]]
        hashes += [mix(less ^ mix((place.astype(np.uint64) << np.uint64(32)) + size.astype(np.uint64))) & ~_ROLE | np.uint64(_REPLACED),
                   lines.hash[whole] & ~_ROLE | np.uint64(_SHORTER), less & ~_ROLE | np.uint64(_LONGER)]
        docs += [doc[line], doc[whole], doc[line]]
    return _send(table, _EDIT, np.concatenate(hashes), np.concatenate(docs), buckets)


def _answer(table: pa.Table) -> pa.Table:
    """For one bucket: the hashes of which a part has a later document than the smallest one anywhere, with that one.

    Of equal lines a part settles its own, so there only smaller documents of other parts are told.
    """
    bucket, kind = table["bucket"][0].as_py(), table["kind"][0].as_py()
    parts, raw, more = (table[c].to_pylist() for c in (_PART, "hashes", "docs"))
    if kind == _VARIANT:
        own = [unpack_sorted(x, np.uint32) for x in raw]
        values, count = np.unique(np.concatenate([*own, *(unpack_sorted(x, np.uint32) for x in more)]), return_counts=True)
        shared = [(p, np.intersect1d(x, values[count > 1], assume_unique=True)) for p, x in zip(parts, own, strict=True)]
        return _rows([(bucket, p, kind, pack_sorted(x), b"") for p, x in shared if len(x)])
    own = []
    for h, d in zip(raw, more, strict=True):
        h = unpack_sorted(h, np.uint64)
        smallest = unpack_planes(d[:8 * len(h)], np.int64)
        own.append((h, smallest, smallest + unpack_planes(d[8 * len(h):], np.int64) if kind == _EDIT else smallest))
    hashes, docs = (np.concatenate([x[i] for x in own]) for i in (0, 1))
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    hashes, docs = hashes[new], docs[new]
    out = []
    for part, (h, _, last) in zip(parts, own, strict=True):
        wanted = h
        if kind == _EDIT:  # a shorter line looks for longer ones and the other way round
            role = h & _ROLE
            wanted = h & ~_ROLE | np.where(role == _REPLACED, role, _ROLE - role)
        there, at = _find(hashes, wanted)
        late = there & (docs[at] < last)
        if late.any():
            out.append((bucket, part, kind, pack_sorted(h[late]), pack_planes(docs[at[late]])))
    return _rows(out)


def _keep(table: pa.Table, replies: pa.Table, min_words: int, buckets: int) -> pa.Table:
    """The part's documents without the lines that must go."""
    edits, edit_docs = _told(replies, _EDIT)
    texts, total, removed = [], [], []
    for t, lines, first, doc in _earliest_lines(table, replies, min_words):
        own = np.flatnonzero(first & lines.long)
        line, place, less = lines.without_each_word(own)
        size = (lines.end - lines.first)[lines.filled[line]]
        keys = (mix(less ^ mix((place.astype(np.uint64) << np.uint64(32)) + size.astype(np.uint64))) & ~_ROLE | np.uint64(_REPLACED),
                lines.hash[own] & ~_ROLE | np.uint64(_SHORTER), less & ~_ROLE | np.uint64(_LONGER))
        kept = np.ones(len(lines.begin), bool)
        kept[lines.filled[~first]] = False
        for key, who in zip(keys, (line, own, line), strict=True):
            there, at = _find(edits, key)
            kept[lines.filled[who[there & (edit_docs[at] < doc[who])] if len(edits) else who[:0]]] = False
        ends = np.append(lines.begin[1:], len(t.data))
        raw, cuts = t.data.tobytes(), np.searchsorted(lines.text, np.arange(len(t) + 1)).tolist()
        for i in range(len(t)):
            span = range(cuts[i], cuts[i + 1])
            keep = b"".join(raw[lines.begin[k]:ends[k]] for k in span if kept[k]) if not kept[cuts[i]:cuts[i + 1]].all() \
                else raw[t.bounds[i]:t.bounds[i + 1]]
            texts.append(keep.decode())
            total.append(len(span))
            removed.append(int((~kept[cuts[i]:cuts[i + 1]]).sum()))
    table = table.set_column(table.column_names.index("text"), "text", pa.array(texts, pa.string()))
    return table.drop_columns([_PART]).append_column("n_lines", pa.array(total, pa.int64())) \
        .append_column("n_removed", pa.array(removed, pa.int64()))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Take from every document the lines that are equal or nearly equal to a line of an earlier one.

    Earlier means a smaller doc_id; of equal lines within one document the first stays. Returns all columns
    of ``docs`` with the text that is left, and n_lines and n_removed. Lines end at a newline, words at
    ASCII white space. Lines of fewer than ``min_words`` words go only if equal, lines without words stay.
    A document keeps its row even if nothing of its text is left; a null text comes back empty. Rows with
    the same doc_id, or without any, are one document; those without come after all others.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(*own).withColumns({
        "doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string"),
        _PART: F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(2 * buckets)).cast("int")})
    parts = rows.groupBy(_PART)

    def answers(messages: DataFrame) -> DataFrame:
        return messages.groupBy("bucket").applyInArrow(_answer, _MESSAGES)

    equal = answers(parts.applyInArrow(lambda t: _equal_lines(t, min_words, buckets), _MESSAGES))
    variants = answers(parts.cogroup(equal.groupBy(_PART)).applyInArrow(
        lambda t, replies: _variants(t, replies, min_words, buckets), _MESSAGES))
    edits = answers(parts.cogroup(equal.unionByName(variants).groupBy(_PART)).applyInArrow(
        lambda t, replies: _edits(t, replies, min_words, buckets), _MESSAGES))
    schema = rows.drop(_PART).withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return parts.cogroup(equal.unionByName(edits).groupBy(_PART)).applyInArrow(
        lambda t, replies: _keep(t, replies, min_words, buckets), schema)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that earlier ones have already."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
