"""Match the tokens of two tokenizers over the same texts, and count which ids go together.

Both encode each text whole. Where a token of either begins with a space at the same
byte, the text is cut: almost every word becomes a window of a few ids, and the same
windows come again and again. So each pair of id tuples is aligned once, and a text's
alignment is that of its windows in a row.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import mix, run_hashes, texts_of
from tarmac.llm.storage import stored
from tarmac.llm.token_counts import PATTERN

#: Characters from which a text goes to the encoder that is slower, but takes white space of any length.
VERY_LONG = 500_000

#: Gives the ids of each of some texts, with a space before it; and the bytes of every id.
Encoder = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


@lru_cache(maxsize=2)
def byte_level_encoder(folder: str) -> Encoder:
    """The vocabulary ``byte_bpe_50k`` of a folder of tokenizers.

    The two libraries that read this vocabulary give the same ids; the faster one fails on a million spaces.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    slow.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(" " + x) if len(x) < VERY_LONG else slow.encode(" " + x, add_special_tokens=False).ids for x in texts]

    return encode, sorted(ranks, key=ranks.get)


@lru_cache(maxsize=2)
def piece_encoder(folder: str) -> Encoder:
    """The vocabulary ``piece_bpe_32k`` of a folder of tokenizers; it puts the space before a text by itself.

    None of its pieces goes on after a word into the next space. So the different words of all texts, with
    the spaces before them, are encoded once each, and a text's ids are theirs in a row.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError("a piece of this model holds a space after a word")
    word = re.compile(" +[^ ]*")

    def encode(texts: list[str]) -> list[list[int]]:
        words = [word.findall(" " + x) for x in texts]
        different = list(set(chain.from_iterable(words)))
        ids = dict(zip(different, model.encode([x[1:] for x in different], num_threads=1), strict=True))
        ids[" "] = [model.piece_to_id("▁")]
        return [list(chain.from_iterable(map(ids.__getitem__, x))) for x in words]

    return encode, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start to before its end, in a row."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class Aligned:
    """Aligned texts: tokens of both kinds and groups of each, the groups in writing, and each text's pairs of ids with their number."""

    counts: np.ndarray
    groups: list[str]
    link_bounds: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns texts with two encoders.

    A group of tokens ends where tokens of both end. It is written ``a1,a2|b1``; its link is the pair of its last
    ids, as one number (the first id times 2^32 plus the second).
    """

    def __init__(self, a: Encoder, b: Encoder) -> None:
        self.encoders = a, b
        self.sizes = [np.array(list(map(len, x[1]))) for x in (a, b)]
        self.spaced = [np.array([t.startswith(b" ") for t in x[1]]) for x in (a, b)]
        size = max(len(a[1]), len(b[1]))
        width = len(str(size)) + 1
        self.digits = np.frombuffer("".join(str(i).ljust(width, "\0") for i in range(size)).encode(), np.uint8).reshape(-1, width)
        self.n_digits = (self.digits > 0).sum(1)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Each text's ids by both; none if it is empty or either can't give it back."""
        (encode_a, bytes_a), (encode_b, bytes_b) = self.encoders
        found = []
        for text, a, b in zip(texts, encode_a(texts), encode_b(texts), strict=True):
            whole = f" {text}".encode()
            same = text and b"".join(map(bytes_a.__getitem__, a)) == whole == b"".join(map(bytes_b.__getitem__, b))
            found.append((a, b) if same else ([], []))
        return found

    def align_windows(self, a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Align windows that lie in a row and end after ``cuts`` of the ids ``a``: their groups in writing, all links, and links of each."""
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        place_a = np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(shared, ends_a)]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(shared, ends_b)]
        ids = np.empty(len(a) + len(b), np.int64)
        ids[place_a], ids[place_b] = a, b
        mark = np.full(len(ids), ord(","), np.uint8)
        mark[place_a[last_a]], mark[place_b[last_b]] = ord("|"), ord(";")
        digits = self.digits[ids]
        digits[np.arange(len(ids)), self.n_digits[ids]] = mark
        written = digits[digits > 0].tobytes()
        n_groups = np.searchsorted(last_a, cuts)
        ends = np.cumsum(self.n_digits[ids] + 1)[place_b[last_b[n_groups - 1]]].tolist() if len(cuts) else []
        return [written[i:k - 1] for i, k in zip([0, *ends], ends, strict=False)], (a[last_a] << 32) + b[last_b], np.diff(n_groups, prepend=0)

    def align(self, texts: list[str]) -> Aligned:
        """Align all texts. Each begins with a space in both, so no window reaches over into the next text."""
        encoded = self.encode(texts)
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in zip(*encoded, strict=True))
        n_tokens = np.array([[len(x) for x in both] for both in encoded])
        starts = [np.cumsum(sizes[ids]) - sizes[ids] for ids, sizes in zip((a, b), self.sizes, strict=True)]
        anchors = np.intersect1d(*(at[spaced[ids]] for ids, at, spaced in zip((a, b), starts, self.spaced, strict=True)), assume_unique=True)
        cuts_a, cuts_b = (np.append(np.searchsorted(at, anchors), len(at)) for at in starts)
        windows = run_hashes(a, cuts_a[:-1], cuts_a[1:]) + mix(run_hashes(b, cuts_b[:-1], cuts_b[1:]))
        _, first, which = np.unique(windows, return_index=True, return_inverse=True)
        written, links, n_links = self.align_windows(
            a[spans(cuts_a[first], cuts_a[first + 1])], b[spans(cuts_b[first], cuts_b[first + 1])], np.cumsum(cuts_a[first + 1] - cuts_a[first]))

        bounds = np.searchsorted(cuts_a, np.cumsum(np.append(0, n_tokens[:, 0])))
        in_order = [written[i] for i in which.tolist()]
        groups = [b";".join(in_order[i:k]).decode() for i, k in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]
        ends = np.cumsum(n_links)
        links, number = np.unique(links, return_inverse=True)
        owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), n_links[which])
        keys, times = np.unique(owner * max(1, len(links)) + number[spans((ends - n_links)[which], ends[which])], return_counts=True)
        return Aligned(np.column_stack([n_tokens, np.bincount(owner, minlength=len(texts))]), groups,
                       np.searchsorted(keys, np.arange(len(texts) + 1) * max(1, len(links))), links[keys % max(1, len(links))], times)


@lru_cache(maxsize=2)
def _aligner(folder: str) -> Aligner:
    return Aligner(byte_level_encoder(folder), piece_encoder(folder))


def align_tokens(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Align both tokenizers' ids over every text of ``docs`` (doc_id, text).

    Returns doc_id, n_a, n_b (tokens of each), n_groups, groups (``a1,a2|b1;a3|b2,b3``: ids between two shared
    ends) and links (each pair of ids that end together, and how often). A text that is null or empty, or that
    either tokenizer can't give back byte for byte, has no tokens. One row for each row of ``docs``, also for
    missing or repeated ids; other columns are not read. ``tokenizers`` is the folder of the tokenizers' files.
    """
    link = pa.struct([("pair", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizers)
        for batch in batches:
            for t in texts_of(batch.column("text"), 1 << 20):
                found = aligner.align([t.data[i:k].tobytes().decode("utf-8", "replace") for i, k in zip(t.bounds, t.bounds[1:], strict=False)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(t.first_row, len(t)), *(pa.array(x, pa.int64()) for x in found.counts.T),
                    pa.array(found.groups, pa.string()),
                    pa.ListArray.from_arrays(pa.array(found.link_bounds, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(found.pairs, pa.int64()), pa.array(found.times, pa.int64())], fields=list(link))),
                ], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, n: long>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How well each text's links agree with those of all texts.

    Takes rows of ``align_tokens`` with a column ``row`` that tells them apart. Returns them without links, with
    n_links, n_best (links to the id that their second id goes with most often in all texts, ties included)
    and count_sum (for every link, how many links of all texts have its pair of ids).

    Of two tokens that end together one is the end of the other. So there are no more different pairs than
    both vocabularies have bytes, however many texts there are, and the counted pairs can be broadcast.
    """
    links = aligned.select("row", F.inline("links"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = F.col("count") == F.max("count").over(Window.partitionBy(second))
    pairs = stored(links.groupBy("pair").agg(F.sum("n").alias("count")).select("pair", "count", best.alias("best")), "token-pairs")
    sums = links.join(F.broadcast(pairs), "pair").groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"]).drop("row")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two tokenizers aligned over all documents, with each document's agreement with the rest."""
    aligned = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups")
    return count_links(stored(aligned, "aligned-tokens")) \
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
