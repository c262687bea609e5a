import os

import numpy as np

from pyspark.sql import functions as F

from corpus_pipeline import LEAST_LANGUAGE_SCORE
from salesframe.llm import cotraining, string_kernel, toxicity
from salesframe.llm.samples import held_out
from salesframe.sources.tables import read_table


def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, data_root, odd_documents, no_documents):
    docs = read_table(spark, tables(data_root), "documents")
    model = string_kernel.train(docs.where(~held_out()))
    found = string_kernel.identify_languages(docs.where(held_out()), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = string_kernel.identify_languages(odd_documents.withColumn("lang_pred", F.lit(1)), model).collect()
    assert len(odd) == odd_documents.count()
    for r in odd:
        assert 0 <= r.lang_score <= 1 and (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    assert string_kernel.train(no_documents) is None
    assert {r.lang_pred for r in string_kernel.identify_languages(odd_documents, None).collect()} == {"und"}


def test_texts_in_no_learned_language_are_not_told(spark, data_root):
    rows = read_table(spark, tables(data_root), "documents").where("lang is not null and length(text) > 100").collect()
    rng = np.random.default_rng(3)
    noise = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz    "), 400)) for _ in range(100)]  # made up: random letters
    names = sorted({r.lang for r in rows})
    told = lambda model, texts: np.mean(np.array(string_kernel.predict(model, texts)[1]) >= LEAST_LANGUAGE_SCORE)
    for known in (names[:1], names[:2], names[:3], names):
        learned = [r for r in rows[::2] if r.lang in known]
        model = string_kernel.fit([r.text for r in learned], [r.lang for r in learned])
        assert told(model, noise) <= 0.05
        assert told(model, [r.text for r in rows[1::2] if r.lang in known]) >= 0.98
        if len(known) in (2, 3):
            assert told(model, [r.text for r in rows[1::2] if r.lang not in known]) <= 0.1


def test_toxicity_of_held_out_documents(spark, data_root, odd_documents, no_documents):
    docs, labels = (read_table(spark, tables(data_root), t) for t in ("documents", "labels"))
    model = toxicity.train(docs.where(~held_out()), labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model).join(labels.where(held_out()), "doc_id").toPandas()
    guess = scored.toxicity >= 0.5
    assert guess[scored.toxic == 0].mean() <= 0.02 and guess[scored.toxic == 1].mean() >= 0.5
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.toxicity < 0.5 for r in odd)
    assert toxicity.score_toxicity(no_documents, toxicity.train(no_documents, labels)).count() == 0


def test_label_model_weighs_repeated_voters_once():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    vote = lambda hit, false: rng.random(4000) < np.where(truth, hit, false)
    noisy = vote(0.5, 0.2)
    votes = np.column_stack([vote(0.7, 0.02), vote(0.6, 0.02), vote(0.6, 0.03), *[noisy] * 6]).astype(float)
    belief = toxicity.label_model(votes, np.full(4000, np.nan), 0.2)
    assert ((belief > 0.5) == truth).mean() > 0.93


def test_quality_of_labelled_documents(spark, data_root, odd_documents, no_documents):
    docs, labels = (read_table(spark, tables(data_root), t) for t in ("documents", "labels"))
    model = cotraining.train(docs.where(~held_out()), labels)
    scored = cotraining.score_quality(docs, model).join(labels, "doc_id").where(held_out()).toPandas()
    good = scored.quality_score >= cotraining.GOOD
    assert (good == (scored.quality == 1)).mean() >= 0.9
    odd = cotraining.score_quality(odd_documents, model).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.quality_score <= 1 for r in odd)
    assert cotraining.score_quality(no_documents, model).count() == 0
    cotraining.score_quality(odd_documents, cotraining.train(no_documents, labels)).collect()


def test_quality_views_learn_from_every_unlabelled_document(spark, monkeypatch):
    rows = [(i, f"good calm words {i}" if i % 2 else f"bad loud noise {i}", "a" if i % 2 else "b", "en") for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[9], (1001, rows[9][1], "a", "en"), (None, "good", "a", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    marked = labels.withColumn("quality", F.col("quality").cast("double"))
    drawn = np.random.default_rng(0).permutation(100)
    y = drawn % 2.0
    first = cotraining.fit(cotraining.lessons([rows[i][1] for i in drawn], [rows[i][2] for i in drawn], ["en"] * 100, y, y), [])
    monkeypatch.setattr(cotraining, "SURE", 0.0)
    sure = {(r.doc_id, r.kind) for r in cotraining.sure_documents(docs, marked, first, 1000).collect()}
    assert {i for i, _ in sure} == {*range(100, 400), 1001}
    assert np.mean([kind[-1] == str(i % 2) for i, kind in sure]) > 0.9
    assert len(cotraining.sure_documents(docs, marked, first, 7).collect()) == 28
    scored = cotraining.score_quality(docs.where("doc_id >= 100"), cotraining.train(docs, labels)).collect()
    assert all((r.quality_score > 0.5) == (r.source == "a") for r in scored)


def test_what_both_quality_views_take_for_granted_counts_once():
    y = (np.arange(100) % 5 > 0).astype(float)
    model = cotraining.fit(cotraining.lessons(["same text"] * 100, ["a"] * 100, ["en"] * 100, y, y), [])
    assert abs(cotraining.scores(model, ["same text"], ["a"], ["en"])[0][0] - 0.8) < 0.08
