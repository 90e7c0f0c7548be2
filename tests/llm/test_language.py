"""Language model: accuracy on texts it has not seen, calibration, and odd texts."""

import random

from pyspark.sql import functions as F

from tillroll.llm import language
from tillroll.llm.sampling import place


def test_held_out_documents_are_told_right(spark, sf001):
    got = language.language_job(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    judged = got.join(documents, "doc_id").where("held_out and lang is not null and text is not null")
    right, total, accepted, score = judged.agg(
        F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
        F.count("*"),
        F.sum(F.col("accepted").cast("int")),
        F.avg("score"),
    ).first()
    assert right >= 0.98 * total and accepted >= 0.98 * total and abs(score - right / total) < 0.05
    assert got.count() == documents.count()


def test_odd_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["kato", "mina", "suro"], "bb": ["zwexx", "qirf", "vluk"]}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "12 .. 3", "kato", "QIRF vluk", "mina suro " * 90_000, "🙂", "字"]
    odd = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["und", "und", "und", "aa", "bb", "aa"]
    assert not got[0].accepted and got[5].accepted and got[6].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_small_sample(spark):
    """Of 8,000 texts 40 are in the rare language; an even draw of 200 would hold one of them."""
    rng = random.Random(3)
    words = {"common": ["kato", "mina", "suro"], "rare": ["zwexx", "qirf", "vluk"]}
    rows = [(i, " ".join(rng.choices(words[k], k=20)), k) for i, k in enumerate((["rare"] + ["common"] * 199) * 40)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=200)
    assert model.predict("vluk qirf zwexx")[0] == "rare" and model.predict("suro kato")[0] == "common"


def test_samples_of_tiny_shares_are_not_empty(spark):
    keys = spark.range(4_000_000)
    assert 1 <= keys.where(place("id") < 2e-6).count() <= 25
    assert keys.where(place("id") < 0.25).count() / 4_000_000 - 0.25 < 0.002
