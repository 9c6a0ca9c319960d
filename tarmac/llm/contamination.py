"""Find documents that hold benchmark items, word for word or with many edits.

A random walk shared by all texts reads characters from a word's start on: each
step notes the character and stays or moves on by a fixed random bit. Texts that
differ by an edit soon fall into step again. Of the notes, many small random
samples are compared with those from every word of every item; one that misses
all edits is enough. There are as many samples as it takes to find the target
share of items again after they were edited at random as much as is allowed.

Where a sample agrees, a piece of the item around it is aligned with the text,
for many places at once. What is still alike is settled by the exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.spans import id_array, ids_of, texts_of

#: An item matches if its edit distance is at most this share of its length.
EDIT_SHARE = 0.2
#: Share of items to be found when they are edited at random up to the allowed share.
TARGET_RECALL = 0.995
#: Steps of a walk, notes in a sample, samples of one walk, and the most samples that are tried.
STEPS, NOTES, SAMPLES_PER_WALK, MAX_SAMPLES = 24, 12, 8, 128
#: Items that are searched for in one pass over the documents; this bounds what is sent to the executors.
ITEMS_PER_PASS = 20_000
#: Items of fewer bytes are too short to tell an edited copy; they are found word for word.
MIN_BYTES = 32
#: Characters of an item that are aligned at once, and how far apart such pieces begin.
_PIECE, _PIECE_STEP, _MARGIN = 64, 32, 8
_CLASSES = 64
_IDEOGRAPHS = 0x2E80

_plain = np.arange(0x110000, dtype=np.uint32)
for _c in map(chr, range(0x1F000)):
    if _c.isspace():
        _plain[ord(_c)] = 32
    elif len(_c.lower()) == 1:
        _plain[ord(_c)] = ord(_c.lower())


def plain_codes(text: str) -> np.ndarray:
    """The text's characters as numbers, in lower case and with plain spaces; each stays one character."""
    return _plain[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def single_spaces(codes: np.ndarray) -> np.ndarray:
    """The places of all characters but white space after white space."""
    space = codes == 32
    return np.flatnonzero(~(space & np.concatenate([[False], space])[:len(codes)]))


def _text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le", "replace")


def _class(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(0x9E3779B1) >> np.uint32(26)).astype(np.uint8)


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Where words begin; in scripts without spaces every character is a word."""
    after_space = np.concatenate([[True], codes[:-1] == 32])[:len(codes)]
    return np.flatnonzero((codes != 32) & (after_space | (codes >= _IDEOGRAPHS)))


def edit_distance_within(item: str, text: str) -> tuple[int, int]:
    """(distance, end): the least edit distance between ``item`` and any part of ``text``, and where that part ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << max(len(item) - 1, 0)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        best = min(best, (distance, end))
    return best


class ItemIndex:
    """Samples of the notes of walks from every word of every item."""

    def __init__(self, items: list[tuple[int, str]], share: float, samples: int) -> None:
        self.share, self.samples = share, samples
        kept = [(i, " ".join((text or "").split())) for i, text in items]
        kept = [(i, text) for i, text in kept if len(text.encode()) >= MIN_BYTES]
        self.ids = [i for i, _ in kept]
        codes = [plain_codes(text) for _, text in kept]
        self.texts = [_text(x) for x in codes]
        self.sizes = np.array([len(x) for x in codes], np.int64)
        self._cut_pieces(codes)
        begin = np.cumsum(self.sizes + 1) - self.sizes - 1
        data = np.concatenate([np.zeros(0, np.uint32), *(np.append(x, np.uint32(32)) for x in codes)])
        at = _word_starts(data)
        self.item = np.searchsorted(begin, at, "right") - 1
        self.offset = at - begin[self.item]
        bits = min(max(len(at).bit_length() + 7, 16), 26)
        self.shift = np.uint32(32 - bits)
        self.tables, self.keys = [], []
        for key in self._keys(data, at):
            table = np.zeros(1 << bits, bool)
            table[key >> self.shift] = True
            order = np.argsort(key, kind="stable")
            self.tables.append(table)
            self.keys.append((key[order], order))

    def _cut_pieces(self, codes: list[np.ndarray]) -> None:
        """For every piece and class of characters, a bit for each place where the piece has one."""
        pieces = [(k, a) for k, x in enumerate(codes) for a in range(0, max(1, len(x) - _PIECE + _PIECE_STEP), _PIECE_STEP)]
        self.first_piece = np.searchsorted([k for k, _ in pieces], np.arange(len(codes)))
        self.piece_begin = np.array([min(a, max(0, len(codes[k]) - _PIECE)) for k, a in pieces], np.int64)
        self.piece_size = np.array([min(_PIECE, len(codes[k])) for k, _ in pieces], np.int64)
        self.masks = np.zeros((len(pieces), _CLASSES), np.uint64)
        for n, (k, _) in enumerate(pieces):
            a, size = self.piece_begin[n], self.piece_size[n]
            np.bitwise_or.at(self.masks[n], _class(codes[k][a:a + size]), np.uint64(1) << np.arange(size, dtype=np.uint64))

    def _keys(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each sample, a hash of its notes at every start."""
        random = np.random.default_rng(11)
        data = np.concatenate([codes, np.zeros(STEPS, np.uint32)])
        # An ideograph says more than a letter, so walks pass fewer of them and fit into short items.
        paces = _class(data) + np.uint8(_CLASSES) * (data >= _IDEOGRAPHS)
        for first in range(0, self.samples, SAMPLES_PER_WALK):
            # Every character moves the walk on at the same number of steps, so no walk dwells on the frequent ones.
            turns = np.tile(np.arange(STEPS)[:, None], 2 * _CLASSES)
            moves = (random.permuted(turns, axis=0) < np.repeat([STEPS // 2, STEPS // 4], _CLASSES)).astype(np.int64)
            at, notes = starts, []
            for step in range(STEPS):
                notes.append(data[at])
                at = at + moves[step][paces[at]]
            for _ in range(first, min(first + SAMPLES_PER_WALK, self.samples)):
                key = np.zeros(len(starts), np.uint32)
                for step in random.choice(STEPS, NOTES, replace=False):
                    key += notes[step] * np.uint32(random.integers(1 << 31) * 2 + 1)
                yield key ^ key >> np.uint32(15)

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item number, place where the item would begin) wherever a sample agrees and the text around it is alike."""
        starts = _word_starts(codes)
        pairs = [np.zeros(0, np.int64)]
        for key, table, (known, entry) in zip(self._keys(codes, starts), self.tables, self.keys, strict=True):
            word = np.flatnonzero(table[key >> self.shift])
            low, high = np.searchsorted(known, key[word], "left"), np.searchsorted(known, key[word], "right")
            count = high - low
            found = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            pairs.append(np.repeat(word, count) * len(self.item) + entry[found])
        pairs = np.concatenate(pairs)
        if not len(pairs):
            return pairs, pairs
        word, entry = np.divmod(pairs, len(self.item))
        item, begin = self.item[entry], starts[word] - self.offset[entry]
        last = (np.append(self.first_piece[1:], len(self.piece_begin)) - 1)[item]
        piece = np.minimum(self.first_piece[item] + np.maximum(self.offset[entry] - _PIECE_STEP // 2, 0) // _PIECE_STEP, last)
        # The same piece at the same place is aligned once, however many samples led there.
        ahead = int(self.sizes.max())
        both = np.unique((begin + self.piece_begin[piece] + ahead) * len(self.piece_begin) + piece)
        place, piece = np.divmod(both, len(self.piece_begin))
        place -= ahead
        alike = self._alike(_class(codes), place, piece)
        item = np.searchsorted(self.first_piece, piece[alike], "right") - 1
        return item, place[alike] - self.piece_begin[piece[alike]]

    def _alike(self, classes: np.ndarray, place: np.ndarray, piece: np.ndarray, block: int = 8192) -> np.ndarray:
        """Whether each piece aligns with the text near its place, with some more edits than its share as they lie unevenly."""
        padded = np.concatenate([np.zeros(_MARGIN, np.uint8), classes, np.zeros(_PIECE + 2 * _MARGIN, np.uint8)])
        masks, one, out = self.masks.ravel(), np.uint64(1), np.zeros(len(place), bool)
        for a in range(0, len(place), block):
            at, row = place[a:a + block], piece[a:a + block] * _CLASSES
            size = self.piece_size[piece[a:a + block]]
            top = (size - 1).astype(np.uint64)
            up, down = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
            distance, best = size.copy(), size.copy()
            for step in range(_PIECE + 2 * _MARGIN):
                match = masks[row + padded[np.clip(at + step, 0, len(padded) - 1)]]
                diagonal = ((match & up) + up ^ up) | match
                plus, minus = down | ~(diagonal | up), up & diagonal
                distance += (plus >> top & one).astype(np.int64) - (minus >> top & one).astype(np.int64)
                plus, minus = plus << one, minus << one
                vertical = match | down
                up, down = minus | ~(vertical | plus), plus & vertical
                np.minimum(best, distance, out=best)
            out[a:a + block] = best <= self.share * size + 2 * np.sqrt(self.share * (1 - self.share) * size)
        return out


def short_items(items: list[tuple[int, str]]):
    """An automaton that finds items of fewer than ``MIN_BYTES`` bytes; None if there are none."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for item, text in items:
        plain = " ".join((text or "").split())
        if 0 < len(plain.encode()) < MIN_BYTES:
            word = _text(plain_codes(plain))
            automaton.add_word(word, (len(word), [*automaton.get(word, (0, []))[1], item]))
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _find_short(automaton, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text number, item, place in the text) of every short item that stands in a text as whole words."""
    text = _text(codes)
    for last, (size, items) in automaton.iter(text):
        begin = last + 1 - size
        i = int(np.searchsorted(bounds, begin, "right")) - 1
        around = text[max(begin - 1, int(bounds[i])):begin], text[last + 1:min(last + 2, int(bounds[i + 1]))]
        if last < bounds[i + 1] and not any(x.isalnum() and x < "\u2e80" for x in around):
            yield from ((i, item, begin - int(bounds[i])) for item in items)


def edited(codes: np.ndarray, share: float, random: np.random.Generator) -> np.ndarray:
    """The characters with ``share`` of them replaced, left out or doubled with another one, at random places."""
    out = [[c] for c in codes.tolist()]
    for i in random.choice(len(out), int(share * len(out)), replace=False):
        other = int(codes[random.integers(len(codes))])
        out[i] = [[other], [other], [], [*out[i], other]][random.integers(4)]
    return np.array([c for x in out for c in x], np.uint32)


def samples_needed(items: list[tuple[int, str]], share: float, trials: int = 1000) -> int:
    """How many samples find the target share of items again after random edits."""
    random, samples = np.random.default_rng(5), SAMPLES_PER_WALK
    index = ItemIndex(items[:trials], share, samples)
    if not index.ids:
        return samples
    copies = [(k, edited(plain_codes(index.texts[k]), share, random)) for k in np.arange(max(len(index.ids), trials // 2)) % len(index.ids)]
    while samples < MAX_SAMPLES and np.mean([k in index.candidates(x)[0] for k, x in copies]) < TARGET_RECALL:
        samples += SAMPLES_PER_WALK
        index = ItemIndex(items[:trials], share, samples)
    return samples


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], share: float, samples: int) -> Iterator[pa.RecordBatch]:
    index, short = ItemIndex(items, share, samples), short_items(items)
    for batch in batches:
        ids = ids_of(batch.column("doc_id"))
        for t in texts_of(batch.column("text")):
            codes = plain_codes(t.data.tobytes().decode())
            places = single_spaces(codes)
            codes, first = codes[places], np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80)])[t.bounds]
            bounds = np.searchsorted(places, first)
            item, begin = index.candidates(codes)
            middle = np.clip(begin + index.sizes[item] // 2, 0, max(len(codes) - 1, 0))
            text = np.searchsorted(bounds, middle, "right") - 1
            room = np.maximum(8, (index.sizes[item] * share).astype(np.int64))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            seen = np.unique(np.stack([text, item, begin // room]), axis=1).T if len(item) else np.zeros((0, 3), np.int64)
            for i, k, place in seen.tolist():
                size = int(index.sizes[k])
                slack = max(8, int(size * share))
                a = max(int(bounds[i]), (place - 1) * slack)
                distance, end = edit_distance_within(index.texts[k], _text(codes[a:min(int(bounds[i + 1]), (place + 3) * slack + size)]))
                if distance <= share * size:
                    found = (distance, max(0, a - int(bounds[i]) + end - size))
                    best[i, k] = min(best.get((i, k), found), found)
            rows = [(i, index.ids[k], distance, start) for (i, k), (distance, start) in best.items()]
            if short:
                exact = {(i, item): start for i, item, start in sorted(_find_short(short, codes, bounds), reverse=True)}
                rows += [(i, item, 0, start) for (i, item), start in exact.items()]
            rows = [(t.first_row + i, item, distance, int(places[min(bounds[i] + start, len(places) - 1)] - first[i])) for i, item, distance, start in rows]
            yield pa.RecordBatch.from_arrays([id_array(ids[[r[0] for r in rows]] if rows else ids[:0]),
                                              *(pa.array([r[c] for r in rows], pa.int64()) for c in (1, 2, 3))],
                                             names=["doc_id", "item_id", "distance", "start"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Which documents (doc_id, text) hold which benchmark items (item_id, text).

    Returns one row for each document and item it holds: doc_id, item_id, distance (edits, at most
    ``edit_share`` of the item's length) and start, about where in the text the closest copy begins.
    Of items edited at random up to that share, ``TARGET_RECALL`` are found.
    Case and the kind and length of white space don't count. Items of fewer than 32 bytes are found only word for
    word. Null texts and items match nothing. Each row is searched, whatever its doc_id. Large benchmarks take several passes over the documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]
        samples = samples_needed(block, edit_share)
        part = rows.mapInArrow(lambda b, block=block, samples=samples: _search(b, block, edit_share, samples),
                               "doc_id long, item_id long, distance long, start long")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
