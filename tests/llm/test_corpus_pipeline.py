"""Stages of the corpus pipeline on odd rows: each returns whole rows of what it was given."""

import pytest

import corpus_pipeline

# All texts and labels are made up for the test.
GOOD, BAD = "the river runs to the sea", "awful nasty hateful words"
#: Columns named like results of the operators, a null in every column, and a repeated row.
SCHEMA = "doc_id long, text string, lang string, score double, removed_key string, kept boolean"
ODD = [(None, GOOD, "en", None, None, None), (None, BAD, "en", 0.1, "x", True), (None, "12 34", "en", 0.1, "x", True), (500, GOOD, "en", 0.1, "x", True),
       (500, BAD, "en", 0.1, "x", True), (500, "56", "en", 0.1, "x", True), (501, None, None, None, None, None), (502, "", "en", 0.1, "x", True),
       (503, "long tail " * 30_000, "en", 0.1, "x", True), (503, "long tail " * 30_000, "en", 0.1, "x", True)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(30)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, BAD if i % 2 else GOOD, "en", 0.5, "k", False) for i in range(200)] + ODD, SCHEMA).repartition(3).cache()


def odd(df):
    return sorted((r.doc_id or 0, (r.text or "")[:25]) for r in df.where("doc_id is null or doc_id >= 500").collect())


def test_rows_are_judged_by_their_text(spark, docs, tables):
    tail = [(503, ("long tail " * 3)[:25])] * 2
    assert odd(corpus_pipeline.keep_languages(spark, docs, tables)) == [(0, BAD), (0, GOOD), (500, BAD), (500, GOOD), *tail]
    assert odd(corpus_pipeline.drop_toxic(spark, docs.where("text rlike '[a-z]'"), tables)) == [(0, GOOD), (500, GOOD), *tail]


def test_leaks_go(spark, docs, tables):
    leak = spark.createDataFrame([(900, "so " + " ".join(f"item{i}" for i in range(30)), "en", 0.5, "k", False)], SCHEMA)
    assert sorted(map(str, corpus_pipeline.drop_benchmark_leaks(spark, docs.union(leak), tables).collect())) == sorted(map(str, docs.collect()))


def test_one_of_each_group_stays(spark, docs, tables):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id is not null and doc_id != 500"), tables)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 501, 502, 503, 503]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_an_empty_table(spark, docs, tables, stage):
    none = stage(spark, spark.createDataFrame([], SCHEMA), tables)
    assert none.columns == docs.columns and none.count() == 0
