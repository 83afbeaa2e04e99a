"""Held-out accuracy and odd rows of the trained operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loyalist.llm import language_crf, pseudo_likelihood, quality_gam
from tests.llm.rows import ODD_TEXTS, folder, words


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    emit, step = rng.random((7, 3)).astype(np.float32), rng.random((3, 3)).astype(np.float32)
    counts = np.array([3, 0, 4])
    mean = language_crf.forward_backward(emit, step, counts)
    for row, (start, n) in enumerate([(0, 3), (3, 0), (3, 4)]):
        total = np.zeros((n, 3))
        for path in np.ndindex(*[3] * n):
            weight = np.prod([emit[start + i, c] for i, c in enumerate(path)]) * np.prod([step[a, b] for a, b in zip(path, path[1:])])
            for i, c in enumerate(path):
                total[i, c] += weight
        expected = (total / total.sum(1, keepdims=True)).mean(0) if n else np.zeros(3)
        assert mean[row] == pytest.approx(expected, abs=1e-5)


def test_language_of_held_out_documents(spark, medium_dir):
    rows = language_crf.document_languages(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id")
    right = rows.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts_and_without_labels(spark):
    base = folder(spark, documents=list(enumerate(ODD_TEXTS)))
    found = language_crf.document_languages(spark, base).collect()
    assert len(found) == len(ODD_TEXTS) and {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}
    model = language_crf.fit(["the cat and the dog " * 9, "le chat et le chien " * 9], ["en", "fr"])
    rows = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "the dog"]], "text string").select(language_crf.identify(spark, model, F.col("text"))).collect()
    assert [r[0]["lang"] for r in rows[:3]] == ["und"] * 3 and rows[4][0]["lang"] == "und" and rows[-1][0]["lang"] == "en"


def test_quality_of_held_out_documents(spark, medium_dir):
    rows = quality_gam.document_quality(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0]
    assert right > 0.95


def test_quality_learns_an_interaction_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    measures = rng.random((3000, len(quality_gam.MEASURES))).astype(np.float32)
    labels = ((measures[:, 2] > 0.5) ^ (measures[:, 5] > 0.5)).astype(float)
    model = quality_gam.fit(measures[:2000], labels[:2000])
    assert ((model.score(measures[2000:]) >= 0.5) == labels[2000:]).mean() > 0.95
    base = folder(spark, documents=list(enumerate(ODD_TEXTS)), labels=[(0, 1), (3, None)])
    rows = quality_gam.document_quality(spark, base).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)


def test_likelihood_prefers_text_in_order(spark):
    sentence = "we keep the red ball under the old tree near the river "
    rng = np.random.default_rng(2)
    mixed = [" ".join(rng.permutation(sentence.split() * 3)) for _ in range(5)]
    base = folder(spark, documents=[*((k, sentence * 60) for k in range(40)), *((100 + k, t) for k, t in enumerate(mixed))])
    found = {r["doc_id"]: r for r in pseudo_likelihood.document_likelihoods(spark, base).collect()}
    assert min(found[k]["mean_log_likelihood"] for k in range(40)) > max(found[100 + k]["mean_log_likelihood"] for k in range(5))
    odd = pseudo_likelihood.document_likelihoods(spark, folder(spark, documents=list(enumerate(ODD_TEXTS)))).collect()
    assert {r["doc_id"]: r["n_words"] for r in odd}[0] == 0 and len(odd) == len(ODD_TEXTS)


def test_likelihood_tells_rare_words_of_one_class_apart(spark):
    # made-up words: the last two texts differ in one rare word, of the same ending
    filler = [(k, " ".join(f"w{n}" for n in range(1000))) for k in range(8)]
    base = folder(spark, documents=[*filler, *((10 + k, "seldombat") for k in range(3)), (20, "oncebat"), (None, "oncebat seldombat")])
    found = {r["doc_id"]: r for r in pseudo_likelihood.document_likelihoods(spark, base).collect()}
    assert found[10]["log_likelihood"] - found[20]["log_likelihood"] == pytest.approx(np.log(4 / 2), abs=1e-4)
    assert len(found) == 13 and found[None]["n_words"] == 2


def test_vocabulary_grows_with_the_corpus(spark):
    sizes = []
    for distinct in (5_000, 3_000_000):
        counts = spark.range(distinct).select(F.col("id").cast("string").alias("word"), F.lit(1).alias("times"))
        sizes.append(pseudo_likelihood.common_words(counts, pseudo_likelihood.group_count(distinct)).count())
    assert sizes == [960, 1700]


def test_network_learns_from_every_word():
    network = pseudo_likelihood.WindowNetwork(["a", "b"])
    assert network.train(iter([pa.array(["a b a b a", "", "b"])])) == 6


def test_windows_stop_at_the_ends_of_a_text():
    edge = pseudo_likelihood.EDGE
    around = pseudo_likelihood.WindowNetwork.windows(np.array([5, 6, 7]), np.array([2, 1]))
    assert around.tolist() == [[edge] * 3, [edge, 5, edge], [6, edge, edge], [edge] * 3]
