"""Count tokens per section of a document while encoding each document only once.

Sections encoded one by one give other tokens than the whole text does. Here the
whole text is encoded, every token keeps its span of the text, and spans are
matched with the sections' own. A token that lies across a border goes to one
section by a stated rule, so the counts always add up to the document's.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.spans import id_array, ids_of, texts_of

#: The split pattern that belongs to the rank files of byte-level tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")
#: Bytes from which a text is split by another library, as the encoder's own fails on a million spaces in a row.
VERY_LONG = 500_000


@lru_cache(maxsize=2)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in lines if line.strip())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding, text: str) -> list[int]:
    """The text's ids, however long its runs of white space are."""
    if len(text) < VERY_LONG:
        return encoding.encode_ordinary(text)
    import regex

    return [i for piece in regex.finditer(PATTERN, text) for i in encoding._encode_single_piece(piece.group())]


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token. Tokens end at ``ends``, sections at ``borders``, both in bytes and rising.

    ``first`` gives a token to the section it begins in, ``last`` to the one it ends in, and ``most`` to the
    one that has most of its bytes, the earliest of equals.
    """
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first, last = np.searchsorted(borders, starts, "right"), np.searchsorted(borders, ends, "left")
    if rule == "first":
        return first
    if rule == "last":
        return last
    chosen = first.copy()
    for i in np.flatnonzero(first != last).tolist():
        cuts = [starts[i], *borders[first[i]:last[i]], ends[i]]
        chosen[i] = first[i] + int(np.argmax(np.diff(cuts)))
    return chosen


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "most") -> DataFrame:
    """Tokens of each line of each document (doc_id, text), the document being encoded as a whole.

    Returns doc_id, section (from 0), start and length (characters, with the line's own line break),
    n_tokens, and n_shared, the tokens counted here that also cover a neighbouring section. A null or
    empty text is one section without tokens. Repeated documents are counted once each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks_path)
        for batch in batches:
            doc_ids = ids_of(batch.column("doc_id"))
            for t in texts_of(batch.column("text"), 1 << 19):
                out = []
                for i in range(len(t)):
                    data = t.data[t.bounds[i]:t.bounds[i + 1]]
                    borders = np.flatnonzero(data == 10) + 1
                    if not len(borders) or borders[-1] != len(data):
                        borders = np.append(borders, len(data))
                    ids = encode(encoding, data.tobytes().decode("utf-8", "replace"))
                    ends = np.cumsum(sizes[np.array(ids, np.int64)])
                    section = attribute(ends, borders, rule)
                    crosses = np.searchsorted(borders, ends, "left") != np.searchsorted(borders, ends - sizes[ids], "right") \
                        if ids else np.zeros(0, bool)
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.concatenate([[0], borders])]
                    out.append((np.full(len(borders), doc_ids[t.first_row + i]), np.arange(len(borders)), chars[:-1], np.diff(chars),
                                np.bincount(section, minlength=len(borders)),
                                np.bincount(section[crosses], minlength=len(borders))))
                yield pa.RecordBatch.from_arrays([id_array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)],
                                                 names=["doc_id", "section", "start", "length", "n_tokens", "n_shared"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, section long, start long, length long, n_tokens long, n_shared long")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
