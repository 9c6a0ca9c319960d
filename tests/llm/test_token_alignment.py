"""Aligned tokens against a plain comparison of all byte offsets."""

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.llm import token_alignment

# Texts made up for the test, some deliberately corrupted.
ODD = [None, "", " ", "  two  spaces ", "a\ttab\nand\r\nlines\n\n", "x▁y", "<s>plain</s><unk> <|endoftext|>", "Ünï — çode “quotes” 漢字 🙂🙂",
       "don't we'll 12345 3.14", "\x00\x01", "é �   　x", "y" * 3000, "same words again", "same words again"]


@pytest.fixture(scope="module")
def plain():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in kept} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in kept)}

    def encode(text):
        """[(id, bytes)] of both tokenizers by their own libraries; none if a text is not given back."""
        if not text:
            return [], []
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        tokens = ([(i, bytes(byte[c] for c in a.id_to_token(i))) for i in ids[0]],
                  [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in ids[1]])
        return tokens if all(b"".join(x for _, x in t) == f" {text}".encode() for t in tokens) else ([], [])

    return encode


def _ends(tokens):
    ends, at = {}, 0
    for n, (i, x) in enumerate(tokens):
        at += len(x)
        ends[at] = n, i
    return ends


def test_alignment_and_counts(spark, plain):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["the ", "token", "ización", " ", "12", ", ", "\n", "naïve ", "x", "Wort", "é"]) for _ in range(rng.choice([5, 80, 400]))) for _ in range(40)]
    docs = spark.createDataFrame([(i or None, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, row string, links string")
    aligned = token_alignment.align_tokens(docs.repartition(3), os.environ["TOKENIZER_DIR"])
    found = {r["doc_id"] or 0: r for r in token_alignment.count_links(
        aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()).collect()}
    assert len(found) == len(texts)
    links, groups = [], []
    for text in texts:
        tokens = plain(text)
        a, b = map(_ends, tokens)
        shared = sorted(a.keys() & b.keys())
        links.append([(a[e][1], b[e][1]) for e in shared])
        cuts = [[0, *(x[e][0] + 1 for e in shared)] for x in (a, b)]
        groups.append(";".join("|".join(",".join(str(i) for i, _ in t[c[n]:c[n + 1]]) for t, c in zip(tokens, cuts)) for n in range(len(shared))))
        assert [found[len(links) - 1][c] for c in ("n_a", "n_b", "n_groups", "groups")] == [len(tokens[0]), len(tokens[1]), len(shared), groups[-1]], text
    counts = Counter(x for doc in links for x in doc)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for i, doc in enumerate(links):
        assert (found[i]["n_links"], found[i]["count_sum"], found[i]["n_best"]) == (
            len(doc), sum(counts[x] for x in doc), sum(counts[x] == most[x[1]] for x in doc))


def test_very_long_texts(spark):
    docs = spark.createDataFrame([(1, " " * 1_200_000), (2, "y" * 600_000), (3, "ab " * 300_000)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"]).drop("links").collect()}
    assert found[1]["n_a"] == 1_200_001 and found[3]["n_groups"] == 300_001
    assert all(r["n_b"] > 0 for r in found.values())


def test_the_stored_table_of_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.aligned_documents(spark, str(tmp_path)).count() == 0


def test_digests(spark, plain, tmp_path):
    spark.createDataFrame([(1, "two words"), (2, "")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["groups_sha256"] for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    (a1, _), (a2, _) = plain("two words")[0]
    (b1, _), (b2, _) = plain("two words")[1]
    assert found == {1: hashlib.sha256(f"{a1}|{b1};{a2}|{b2}".encode()).hexdigest(), 2: ""}
