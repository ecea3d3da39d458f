"""Token counts, clusters and lexical search against plain versions.

All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from math import floor, isfinite, log

import pytest
from tokenizers import Tokenizer

from marketbars.llm import centroids, lexical, tokens
from samples import ODD_SCHEMA, odd_rows, prose


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark, tmp_path_factory):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), ODD_SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def random_texts(seed: int) -> list[str]:
    draw = random.Random(seed)
    mixed = "aaabcdeeinrstho  '''.,!?-19<|>&\n\t\x1c\x00éÉÀßſİΣςс中文かな한글̀̃ñ  ½²٣\U0001f600"
    texts = ["".join(draw.choice(mixed) for _ in range(draw.randrange(60))) for _ in range(3000)]
    texts += ["".join(draw.choice("aehint") for _ in range(draw.randrange(3000))) for _ in range(40)]  # words longer than a chunk
    texts += ["".join(draw.choice("!-.=") for _ in range(draw.randrange(300))) for _ in range(300)]
    return texts + ["", " ", "it's we'll !'s ''s 'sam don't'd", "<|endoftext|>", "a<|startoftext|>B <|endoftext|><|endoftext|", prose(1, 5000), "a" * 5000 + "<|endoftext|> b"]


def test_token_counts_equal_the_library(spark, library):
    texts = random_texts(1)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in tokens.count_tokens(docs, limit=50).collect()}
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [found[i].n_tokens for i in range(len(texts))] == expected
    assert all(found[i].n_bytes == len(t.encode()) and found[i].over_limit == (n > 50) for i, (t, n) in enumerate(zip(texts, expected)))


def test_token_counts_go_on_after_a_new_start(library, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_STATES", 100)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        small = tokens.Compiled(file.read())
    for seed in (2, 3):
        texts = random_texts(seed)[:500]
        assert small.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_odd_rows(odd, library):
    clashing = odd.withColumn("n_tokens", odd.score).withColumn("a.b", odd.size)
    rows = tokens.count_tokens(clashing).collect()
    assert len(rows) == 10 and all(r.shard == "mine" and r["a.b"] == -1 for r in rows)
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in rows)
    assert tokens.count_tokens(odd.limit(0)).count() == 0


def plain_clusters(rows, clusters, rounds, width):
    """Clustering in Python integers, every distance worked out."""
    kept = [(i, [floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()))
    middle = [v for _, v in drawn[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))
    for _ in range(rounds):
        own = [near(v)[1] for _, v in kept]
        for c in {*own}:
            members = [v for (_, v), o in zip(kept, own) if o == c]
            middle[c] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    total = Counter()
    for _, c, d in found:
        total[c] += d
    return sorted(((i, c, d, total[c], sum(total.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest()) for i, c, d in found), key=str)


@pytest.mark.parametrize("width, clusters", [(6, 5), (2, 40), (64, 16)])
def test_clusters_equal_a_plain_version(spark, width, clusters):
    draw = random.Random(width)
    rows = [(i, [draw.choice([-1, 0, 2]) + draw.random() / 4 for _ in range(width)]) for i in range(400)]
    rows += [(1000 + i, [0.5] * width) for i in range(50)] + [(1050, [1e6] * width)]  # ties, and one far off
    rows += [(2000, None), (2001, []), (2002, [0.5] * (width + 1)), (2003, [None] * width), (2004, [float("nan")] * width), (2005, [float("inf")] * width)]
    table = spark.createDataFrame([(i, v, 7, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    found = [tuple(r) for r in centroids.cluster(table, clusters, width=width).collect()]
    assert sorted(found, key=str) == plain_clusters(rows, clusters, 3, width)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.distance) for r in centroids.cluster(few, width=2).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.cluster(few.limit(0), width=2).count() == 0
    assert centroids.cluster(few, width=3).count() == 0


def plain_ranking(docs, items, k):
    """Every document scored for every item."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda text: pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(words(t))) for i, t in docs]
    documents, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in held:
            size = 25 + 75 * sum(c.values()) * documents // max(length, 1)
            score = sum(floor(1000 * log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in words(text) if c[t])
            scored += [(-score, i)] if score > 0 else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_bytes, block_terms", [(8 << 20, 200_000), (20_000, 30)])
def test_search_equals_a_plain_version(spark, monkeypatch, slice_bytes, block_terms):
    monkeypatch.setattr(lexical, "SLICE", slice_bytes)
    docs = [(i, prose(i, 3 + i * 7 % 300)) for i in range(700)] + [(1000 + i, prose(5, 30).upper()) for i in range(40)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "?!   É é 中文"), (2003, prose(3, 20_000))]
    items = [(i, prose(i, 4 + i * 3)) for i in range(25)] + [(30, prose(5, 30)), (31, "É 中文 kala kala"), (32, "..."), (33, None), (34, "nowhere")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = lexical.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), block_terms=block_terms)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_search_of_odd_rows(spark, odd):
    items = spark.createDataFrame([(1, prose(1, 80), 0), (1, prose(1, 80), 0), (None, "kala", 0), (2, "KALA", 0)], "item_id long, text string, doc int")
    found = sorted(map(tuple, lexical.rank_documents(odd, items).collect()))
    assert found == plain_ranking([r[:2] for r in odd_rows()], [(1, prose(1, 80)), (2, "KALA")], 10)  # document 5 comes twice
    assert lexical.rank_documents(odd.limit(0), items).count() == 0 and lexical.rank_documents(odd, items.limit(0)).count() == 0
