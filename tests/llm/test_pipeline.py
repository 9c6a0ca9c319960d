"""The pipeline's stages, alone and in a row, on the smallest tables with some rows added."""

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The tables, with contaminated, clean and repeated documents whose ids are missing or shared."""
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    item = spark.read.parquet(f"{source}/benchmark.parquet").first()["text"]
    own = "Unusual words about granite quarries, tidal harbours and brass instruments fill this entirely separate page of notes."
    more = [(None, f"Before it. {item} After it."), (9001, f"Here too: {item}"), (9001, own), (9002, None), (9003, "")]
    docs.unionByName(spark.createDataFrame([(i, t, "en", "added", len(t or "")) for i, t in more], docs.schema)).write.parquet(f"{target}/documents.parquet")
    return target


def test_contaminated_rows_go_whatever_their_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("source = 'added'")
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], (r["text"] or "")[:7]) for r in kept.collect()) == [(9001, "Unusual"), (9002, ""), (9003, "")]


def test_stages_before_packing_keep_the_columns_and_lose_no_clean_text(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.columns, name
        assert [r["doc_id"] for r in kept.where("text LIKE 'Unusual%'").collect()] == [9001], name
    assert corpus_pipeline.drop_copied_lines(spark, docs.drop("n_chars"), folder).count() == docs.count()
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, folder).count() < docs.count()


def test_all_stages_in_a_row(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    docs = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert 0 < pieces.doc_id.nunique() < len(docs) and set(pieces.doc_id.dropna()) <= docs
    assert pieces.length.sum() == pieces[pieces.start == 0].doc_tokens.sum()


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
