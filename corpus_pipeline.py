"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept. ``run`` applies them in turn
and stores every stage's result before the next begins.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.contamination import find_benchmark_items
from tarmac.llm.lines import drop_repeated_lines
from tarmac.llm.near_duplicates import near_duplicate_groups
from tarmac.llm.packing import pack_sequences
from tarmac.llm.quality import score_documents
from tarmac.llm.storage import stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of low quality and toxic ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_documents(docs, labels).where("accepted").select(*docs.columns)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; every document stays, with the text that is its own."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; rows without a doc_id stay."""
    others = near_duplicate_groups(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, each judged on its own, whatever its doc_id."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = find_benchmark_items(rows.select(F.col("__row").alias("doc_id"), "text"), benchmark)
    found = found.select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(found.hint("merge"), "__row", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences with an even mix of sources."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_copied_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
