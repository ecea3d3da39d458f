from __future__ import annotations

import numpy as np
import pytest

from marketbars.llm import language, private, quality
from samples import ODD_SCHEMA, odd_rows, prose


@pytest.fixture(scope="module")
def bilingual(spark):
    rows = [(i, prose(i, 5 + i % 60, lang), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_codewords_lie_apart():
    for classes in (2, 4, 30):
        code = language.codewords(classes)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(apart) >= {2: 1, 4: 4, 30: 10}[classes]


def test_language_of_unseen_texts(spark, bilingual):
    model = language.fit(bilingual.where("doc_id < 80"))
    found = language.identify(bilingual.where("doc_id >= 80"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)


def test_language_of_odd_rows(spark, bilingual):
    odd = spark.createDataFrame(odd_rows(), ODD_SCHEMA)
    found = language.identify(odd, language.fit(bilingual)).collect()
    assert len(found) == 10 and found[0].shard == "mine"
    assert {r.doc_id for r in found if r.lang_pred == language.UNKNOWN} == {0, 1, 2, 3}
    assert language.fit(bilingual.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {language.UNKNOWN}
    assert language.identify(odd.limit(0), None).count() == 0


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, quality.FEATURES)) for n in (1, 3, 2)]
    x, starts, y = np.concatenate(bags), np.array([0, 1, 4]), np.array([1.0, 0.0, 1.0])
    model = quality.train(bags, y, hidden=4, units=3, epochs=1)
    loss = lambda: -np.mean(y * np.log(p := model.forward(x, starts)["p"]) + (1 - y) * np.log(1 - p))
    for part, gradient in zip(model.parts(), model.gradients(x, starts, y)):
        spot = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        part[spot] += 1e-5
        up = loss()
        part[spot] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[spot], rel=1e-3)
        part[spot] += 1e-5


def test_quality_on_held_out_and_odd_rows(spark):
    junk = lambda i: " ".join(f"{w} |" for w in prose(i, 40).split())
    docs = spark.createDataFrame([(i, prose(i, 90) if i % 2 else junk(i)) for i in range(160)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(5000, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert all(r.predicted == r.doc_id % 2 for r in quality.rate(docs.where("doc_id >= 100"), model).collect())
    odd = quality.rate(spark.createDataFrame(odd_rows(), ODD_SCHEMA), model).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)
    assert quality.fit(docs, labels.limit(0)) is None


def test_patterns_for_personal_data():
    """Addresses and numbers made up for the test."""
    text = "a.b@x-1.example.com, 10.0.0.255, 300.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (425) 555-0100, x@y"
    found = [(private.KINDS[k], text[a:b]) for a, k, b in private.well_formed(text)]
    assert found == [("email", "a.b@x-1.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (425) 555-0100")]
    assert private.well_formed("pay 4111-1111-1111-1111 now") == [(4, 2, 23)]
    assert private.well_formed("9" * 200_000 + "@" * 50_000) == []


def test_tagger_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, private.CLASSES, (3, 9)).astype(np.uint8), rng.integers(0, private.TAGS, (3, 9)).astype(np.uint8)
    model = private.train(x, y, size=3, steps=2, batch=2)
    for lstm in (model.ahead, model.back):
        lstm.look, lstm.recur, lstm.bias = (p.astype(float) for p in (lstm.look, lstm.recur, lstm.bias))
    model.out, model.out_bias, model.step = (p.astype(float) for p in (model.out, model.out_bias, model.step))

    def loss():
        score = model.hidden(x).astype(float) @ model.out + model.out_bias
        total, gold = score[0], score[0][np.arange(3), y[:, 0]]
        for t in range(1, 9):
            total = np.log(np.exp(total[:, :, None] + model.step).sum(1)) + score[t]
            gold = gold + model.step[y[:, t - 1], y[:, t]] + score[t][np.arange(3), y[:, t]]
        return np.mean(np.log(np.exp(total).sum(1)) - gold)

    for part, gradient in zip(model.parts(), model.gradients(x, y)):
        spot = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        part[spot] += 1e-3
        up = loss()
        part[spot] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[spot], rel=0.02, abs=1e-4)
        part[spot] += 1e-3


def test_tagger_adds_what_patterns_miss(spark):
    """Addresses and numbers made up for the test."""
    rng = np.random.default_rng(2)
    number = lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    address = lambda: f"{prose(int(rng.integers(1e6)), 1)}@mail{rng.integers(9)}.example.com"
    docs = spark.createDataFrame([(i, f"{prose(i, 9)} {number() if i % 2 else address()} {prose(i + 999, 9)}") for i in range(300)], "doc_id long, text string")
    model = private.fit(docs)
    new = spark.createDataFrame([(1, "kala mira sato (425) 555-0187 vena luno tiri"), (2, "kala mira sato 12345 vena"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.spans for r in private.find(new, model).collect()} == {1: "phone:15:29", 2: "", 3: ""}
    odd = private.find(spark.createDataFrame(odd_rows(), ODD_SCHEMA), model).collect()
    assert len(odd) == 10 and {r.n_email for r in odd} == {0}
    assert private.fit(docs.limit(0)) is None
