"""Classifiers on held-out rows, and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm import hard_negatives, language_id, quality_model, vector_search


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    parts = {"en": ["the", "ing", "wh", "th", "ed", "ly"], "de": ["sch", "ung", "ä", "ich", "ver", "heit"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fresh = [(i, make(lang), lang) for i, lang in enumerate(["en", "de"] * 20)] + [(98, None, "und"), (99, "12 !", "und")]
    found = language_id.predict(spark.createDataFrame(fresh, "doc_id long, text string, score string"),
                                language_id.train(known)).collect()
    expected = {row[0]: row[2] for row in fresh}
    assert np.mean([r.lang_pred == expected[r.doc_id] for r in found]) > 0.95
    assert all(r.lang_pred == "und" for r in found if r.doc_id >= 98) and all(0 <= r.score <= 1 for r in found)
    assert language_id.train(known.limit(0)) is None


def test_rare_languages_are_learned(spark):
    # Made-up languages, stored one after the other; the last has 12 of 30,012 texts.
    rng = random.Random(2)
    parts = {"en": ["the", "ing", "wh", "ed"], "de": ["sch", "ung", "ich", "heit"], "cy": ["llw", "ydd", "rhy", "ffa"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))
    texts = {lang: [make(lang) for _ in range(12)] for lang in parts}
    rows = [(texts[lang][i % 12], lang) for lang, count in (("en", 15000), ("de", 15000), ("cy", 12)) for i in range(count)]
    trained = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert trained[1] == ["cy", "de", "en"]
    fresh = spark.createDataFrame([(make(lang), lang) for lang in parts for _ in range(20)], "text string, lang string")
    assert language_id.predict(fresh, trained).where("lang_pred = lang").count() > 55


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    network = language_id.ByteGru(3, hidden=4)
    network.weights = [w.astype(np.float64) for w in network.weights]
    text, labels, weight = rng.integers(0, 256, (5, 7)), rng.integers(0, 3, 5), np.ones(5)

    def loss():
        chances = network.probabilities(network.states(text).astype(np.float64))
        return -np.log(chances[:, labels, np.arange(5)]).mean()

    for w, g in zip(network.weights, network.gradients(text, labels, weight)):
        for place in [tuple(i) for i in np.argwhere(np.abs(g) > 1e-3)[:5]]:
            at = w[place]
            w[place] = at + 1e-2
            up = loss()
            w[place] = at - 1e-2
            down = loss()
            w[place] = at
            assert abs((up - down) / 2e-2 - g[place]) < 1e-3


def test_quality_of_unseen_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["rates", "rose", "after", "the", "bank", "spoke"]) + rng.choice("abcde")
                            for _ in range(80))
    rows = [(i, good() if i % 4 else "BUY!! NOW!! " * 30, f"site{i % 4 == 0}") for i in range(400)]
    documents = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality_model.train(documents, labels, ["source"])
    found = {r.doc_id: r for r in quality_model.score(documents, model, ["source"]).collect()}
    assert np.mean([found[i].good == (i % 4 > 0) for i in range(200, 400)]) > 0.98 and len(found) == 401
    assert quality_model.train(documents, labels.limit(0), ["source"]) is None
    assert quality_model.score(documents, None, ["source"]).where("good").count() == 401


def test_each_view_learns_from_the_other():
    # Made-up documents with one of 40 words in each view, half of them good; 40 labels do not show every word.
    rng = np.random.default_rng(8)

    def documents(count):
        labels = rng.integers(0, 2, count)
        return [np.eye(40, dtype=np.float32)[rng.integers(0, 20, count) + 20 * labels] for _ in range(2)], labels

    (views, labels), (pool, _), (fresh, truth) = documents(40), documents(3000), documents(2000)
    alone = quality_model.co_train(views, labels, [x[:0] for x in pool]).scores(fresh)
    together = quality_model.co_train(views, labels, pool).scores(fresh)
    # What a view gains can only come from labels that the other one passed on.
    for before, after in zip(alone, together):
        assert np.mean((after >= 0.5) == truth) > max(0.95, np.mean((before >= 0.5) == truth) + 0.02)


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(9)
    centres = 4 * rng.standard_normal((40, 16))
    clustered = centres[rng.integers(0, 40, 4000)] + 0.1 * rng.standard_normal((4000, 16))
    for vectors, fewest, most in ((clustered, 1, 8), (rng.standard_normal((4000, 16)), 15, 40)):
        space = vector_search.Space(vectors, np.sqrt((vectors ** 2).sum(1).max()), 40)
        assert fewest <= space.probes(vectors, 20, 0.98) <= most


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5001, None), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24), (5005, [1.0]),
           (None, rows[0][1]), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=20, lists=8).collect()
    hits = 0
    for query in range(0, 3000, 20):
        products = (vectors * vectors[query]).sum(1)
        products[query] = -np.inf
        expected = np.lexsort((np.arange(3000), -products))[:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 21))
        assert all(abs(products[v] - score) < 1e-9 for _, v, score in own)
        hits += len({v for _, v, _ in own} & set(expected.tolist()))
    assert hits / (150 * 20) >= 0.95
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(few, few).count() == 20
    assert vector_search.nearest_vectors(few.limit(0), few).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    # Made-up clusters, with equal vectors and ties, and labels that partly follow them.
    centres = rng.standard_normal((12, 8))
    vectors = centres[rng.integers(0, 12, 900)] + 0.2 * rng.standard_normal((900, 8))
    vectors /= np.sqrt((vectors ** 2).sum(1))[:, None]
    vectors[200:260] = vectors[200]
    labels = np.where(rng.random(900) < 0.8, (vectors @ centres.T).argmax(1) % 4, rng.integers(0, 4, 900))
    labels[:3] = 9
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for anchor in range(0, 900, 10):
        scores = whole @ whole[anchor]
        order = np.lexsort((np.arange(900), -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            below = [i for i in order if labels[i] != labels[anchor]
                     and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]][:3]
            expected |= {(anchor, positive, rank + 1, i, scores[positive], scores[i]) for rank, i in enumerate(below)}
    rows = [(i, int(label), v.tolist(), 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, rows[1][2], 1), (1010, 1, None, 1), (1020, 1, [float("nan")] * 8, 1), (1030, 1, [None] * 8, 1),
           (1040, 1, [1.0], 1), (None, 1, rows[2][2], 1), (1050, 1, [1e200] * 8, 1), rows[10]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, leaf int")
    for leaf in (hard_negatives.LEAF, 40):
        found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, leaf=leaf).collect()
        assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_subtrees_without_the_scores_are_passed_over():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.integers(-200, 200, (40, 8)), 30, axis=0) + rng.integers(0, 5, (1200, 8)).astype(float)
    tree = hard_negatives.SplitTree(vectors, np.sqrt((vectors ** 2).sum(1).max()), 1200, 30, fan_out=6)

    def seen(node, found, nearest):
        for j in np.unique(nearest):
            tree.low[node][:, j] = found[nearest == j].min(0)
            tree.high[node][:, j] = found[nearest == j].max(0)

    leaves = tree.place(vectors, seen)
    scores = vectors @ vectors.T
    best = scores.max(1)
    row, leaf = tree.reached(vectors, best * 0.9, best)
    reached = set(zip(row.tolist(), leaf.tolist()))
    wanted = {(i, leaves[j]) for i, j in zip(*np.nonzero((scores >= 0.9 * best[:, None]) & (scores <= best[:, None])))}
    assert wanted <= reached and len(reached) < 0.5 * 1200 * tree.leaves
