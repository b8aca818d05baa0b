"""The corpus stages one by one, and all of them in order. The texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from turnstile.llm import stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def prose(words, draw=random.Random(6)):
    return " ".join(draw.choice("alder birch cedar dogwood elm fir gum hazel ivy juniper".split()) + draw.choice("abcdefgh") for _ in range(words))


def kept(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_near_copies_go_and_documents_without_an_id_stay(spark, tmp_path):
    one, two = prose(80), prose(80)
    docs = documents(spark, [(3, one), (1, one), (2, two), (4, None), (5, ""), (None, one), (None, prose(90)), (2, two)])
    out = stages.keep_one_per_group(spark, docs, str(tmp_path))
    assert out.columns == docs.columns and kept(out) == [1, 2, 2, 4, None, None]


def test_documents_with_a_benchmark_item_go(spark, tmp_path):
    item = prose(30)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, prose(200) + " " + item + " " + prose(50)), (2, prose(300)), (3, None), (None, prose(40))])
    assert kept(stages.drop_contaminated(spark, docs, str(tmp_path))) == [2, 3, None]


def test_rejected_documents_are_those_rated_low(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stages.keep_good_quality(spark, docs, folder)
    left = {r.doc_id for r in out.select("doc_id").collect()}
    rated = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    good = [r.doc_id in left for r in rated if r.quality == 1 and r.toxic == 0]
    toxic = [r.doc_id in left for r in rated if r.toxic == 1]
    assert sum(good) >= 0.97 * len(good) and sum(toxic) <= 0.1 * len(toxic)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_all_stages_in_order(spark, data_root, tables):
    out = corpus_pipeline.run(spark, f"{data_root}/{tables}").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("doc_id", "text").collect()}
    assert 0 < len(out) < len(texts)
    assert all(r.decoded == texts[r.doc_id] for r in out)
