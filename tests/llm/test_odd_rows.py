"""Operators on missing ids and texts, repeated rows, tied ids and extra columns named like their own."""

import os
from collections import Counter

import pytest

from tarmac.llm import chat, contamination, fingerprints, lines, near_duplicates, packing, passages, quality, surrogates, token_counts

LONG = " ".join(f"word{i % 97}x{i % 89}" for i in range(120))
ROWS = [(1, LONG, "web", "en"), (1, LONG, "web", "en"), (1, "another text under the same id", None, None), (2, LONG, "web", "en"),
        (None, LONG, None, None), (None, None, None, None), (3, None, "web", None), (4, "", None, "en"), (5, "y" * 300_000, "web", "en")]
#: Names that the operators use for columns of their own.
CLASHING = ("id", "value", "n", "part", "queue", "component", "component_id", "kept", "n_lines", "n_removed", "good", "toxicity", "accepted",
            "block", "area", "retained", "quality", "toxic", "item_id", "start", "surrogate", "found", "pieces", "n_tokens")


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string, lang string")
    return rows.selectExpr("*", *(f"'own' AS {c}" for c in CLASHING)).repartition(3)


def _ids(found):
    return Counter(r["doc_id"] for r in found)


EVERY = Counter(r[0] for r in ROWS)


def test_near_duplicates(docs):
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert _ids(found) == EVERY
    assert all(r["component_id"] == 1 for r in found if r["doc_id"] in (1, 2))
    assert sorted(r["kept"] for r in found if r["doc_id"] is None) == [False, True]


def test_passages(docs):
    found = passages.remove_repeated_passages(docs).collect()
    assert _ids(found) == EVERY
    assert [r["n_removed"] for r in found if r["doc_id"] == 2] == [120]
    assert all(r["n_removed"] == 0 for r in found if r["doc_id"] == 1)


def test_lines(docs):
    found = lines.drop_repeated_lines(docs).collect()
    assert _ids(found) == EVERY and all(r["value"] == "own" for r in found)
    assert [r["text"] for r in found if r["doc_id"] == 2] == [""]


def test_packing(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_sequences(docs, path).collect()
    assert set(_ids(found)) == set(EVERY)
    assert sum(r["length"] for r in found) == sum(r["doc_tokens"] for r in found if r["start"] == 0)


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, LONG[:200]), (1, LONG[:200]), (None, LONG[200:400]), (2, None)], "item_id long, text string")
    found = contamination.find_benchmark_items(docs, items.selectExpr("*", "'own' AS doc_id")).collect()
    assert {r["doc_id"] for r in found} == {1, 2, None}


def test_surrogates(docs):
    found = surrogates.replace_personal_data(docs, "key").collect()
    assert _ids(found) == EVERY
    assert Counter(r["text"] for r in found) == Counter(r[1] for r in ROWS)


def test_surrogates_without_an_id(spark):
    # The address is made up for the test.
    rows = spark.createDataFrame([(None, "to kai.7@mail.example.com"), (-1, "to kai.7@mail.example.com"), (None, "to kai.7@mail.example.com")], "doc_id long, text string")
    found = surrogates.replace_personal_data(rows, "key").collect()
    assert len(found) == 3 and len({r["text"] for r in found}) == 1 and "kai.7" not in found[0]["text"]


def test_quality(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, 0, 1), (None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")
    found = quality.score_documents(docs, labels.selectExpr("*", "'own' AS text")).collect()
    assert _ids(found) == EVERY and all(0 <= r["good"] <= 1 and r["accepted"] is not None for r in found)


def test_token_counts(docs):
    found = token_counts.count_section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert set(_ids(found)) == set(EVERY)


def test_fingerprints(docs):
    versions = docs.selectExpr("*", "upper(text) AS edited_text", "doc_id + 1 AS next_id")
    found = fingerprints.compare_versions(versions).collect()
    assert _ids(found) == EVERY


def test_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 0, "assistant", "b")],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r["n_turns"] for r in chat.formatted_conversations(turns.selectExpr("*", "'own' AS parts", "'own' AS formatted")).collect()}
    assert found == {1: 3, None: 1}
