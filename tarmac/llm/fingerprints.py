"""Short fingerprints of whole texts whose likeness follows the edits between them.

A text is cut into segments where its own words say so, and every segment is
embedded by a random walk that all texts share: at step j the walk notes the
character under it and moves on or stays, as a fixed random bit for (j,
character) decides. Two segments that differ by few edits soon fall into step
again, so edit distance becomes Hamming distance between the notes. Sampled
notes of each stretch of the walk form a band; the fingerprint keeps, for each
of its slots, the smallest hash of all bands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.spans import IS_SPACE, Texts, mix, texts_of
from tarmac.llm.storage import stored

SLOTS = 64
#: Steps of the walk in a band, and how many of them are sampled.
BAND_STEPS, SAMPLED = 64, 16
#: One word in so many starts a segment; no segment is longer than so many bytes.
WORDS_PER_SEGMENT, LONGEST_SEGMENT = 32, 1024

_random = np.random.default_rng(7)
_MOVES = _random.integers(0, 2, (2 * LONGEST_SEGMENT, 256)).astype(np.int64)
_SAMPLES = np.zeros(2 * LONGEST_SEGMENT, bool)
for _band in range(0, 2 * LONGEST_SEGMENT, BAND_STEPS):
    _SAMPLES[_band + _random.choice(BAND_STEPS, SAMPLED, replace=False)] = True
_SLOT_FACTORS = _random.integers(0, 1 << 63, SLOTS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _segments(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of all segments; each text's first segment starts with the text."""
    d = np.concatenate([t.data, np.zeros(4, np.uint8)]).astype(np.uint64)
    starts = np.flatnonzero(IS_SPACE[t.data[:-1]] & ~IS_SPACE[t.data[1:]]) + 1
    key = mix(d[starts] | d[starts + 1] << np.uint64(8) | d[starts + 2] << np.uint64(16) | d[starts + 3] << np.uint64(24))
    starts = np.unique(np.concatenate([t.bounds[:-1][np.diff(t.bounds) > 0], starts[key % np.uint64(WORDS_PER_SEGMENT) == 0]]))
    ends = np.append(starts[1:], len(t.data))
    count = -(-(ends - starts) // LONGEST_SEGMENT)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(starts, count) + nth * LONGEST_SEGMENT
    return starts, np.minimum(starts + LONGEST_SEGMENT, np.repeat(ends, count))


def _bands(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every band of every segment's walk."""
    at, end = _segments(t)
    owner = np.searchsorted(t.bounds, at, "right") - 1
    notes = np.zeros(len(at), np.uint64)
    owners, bands = [], []
    for step in range(2 * LONGEST_SEGMENT):
        char = t.data[at]
        if _SAMPLES[step]:
            notes = notes * np.uint64(0x100000001B3) + char + np.uint64(1)
        at = at + _MOVES[step][char]
        if (step + 1) % 16 == 0:
            on = at < end
            if (step + 1) % BAND_STEPS == 0 or not on.all():
                done = slice(None) if (step + 1) % BAND_STEPS == 0 else ~on
                owners.append(owner[done])
                bands.append(mix(notes[done] + np.uint64(step // BAND_STEPS * 0x9E3779B1)))
            if not on.any():
                break
            at, end, owner, notes = at[on], end[on], owner[on], notes[on]
            if (step + 1) % BAND_STEPS == 0:
                notes = np.zeros(len(at), np.uint64)
        else:
            at = np.minimum(at, end - 1)
    return (np.concatenate(owners), np.concatenate(bands)) if owners else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def fingerprint_texts(column: pa.Array) -> pa.Array:
    """The fingerprint of every text of an Arrow column; null counts as empty."""
    found = []
    for t in texts_of(column, 1 << 20):
        owner, band = _bands(t)
        order = np.argsort(owner, kind="stable")
        owner, band = owner[order], band[order]
        slots = np.full((len(t), SLOTS), 0xFFFF, ">u2")
        if len(owner):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            for k, factor in enumerate(_SLOT_FACTORS):
                slots[owner[first], k] = np.minimum.reduceat(band * factor, first) >> np.uint64(20) & np.uint64(0xFFFF)
        found += [row.tobytes().hex() for row in slots]
    return pa.array(found, pa.string())


def fingerprint(text: Column) -> Column:
    """A text's fingerprint, as hexadecimal digits: equal texts have equal ones, and all empty or null texts share one."""
    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        return fingerprint_texts(column)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share, from 0 to 1, of two texts' bands that they have in common."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(SLOTS - 1)), F.lit(0.0),
                       lambda n, k: n + (F.substring(a, k * 4 + 1, F.lit(4)) == F.substring(b, k * 4 + 1, F.lit(4))).cast("double"))
    return 2 * same / (SLOTS + same)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint two versions of each document and compare them with each other and with another document.

    Takes doc_id, text, edited_text and next_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness of the two versions) and near_next (likeness to document
    ``next_id``; null where there is none). Null texts are empty. Of rows with the same doc_id, others are
    compared with the one whose fingerprint is lowest.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited_text", F.lit(""))
    marked = stored(versions.select(
        "doc_id", "next_id", F.char_length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(text).alias("fingerprint"), fingerprint(edited).alias("edited_fingerprint")), "fingerprints")
    others = marked.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return marked.join(others, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
