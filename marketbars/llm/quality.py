"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document carries a label.  Each
passage is encoded, gated attention learns from the labels how much each
passage says about its document, and the classifier reads the passages'
weighted mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.common import annotate, fold, quoted, table

PASSAGE_WORDS = 64
# Classes of bytes: space, line break, vowel, other small letter, capital,
# digit, byte of a non-ASCII letter, then the commonest marks one by one.
MARKS = b".,;:!?|*%&$#@=\"'()+-_/<>"
CLASSES = 7 + len(MARKS) + 1
PAIRS = 128
FEATURES = PAIRS + 4


def byte_classes() -> np.ndarray:
    kind = np.full(256, CLASSES - 1, np.uint16)
    kind[9:14], kind[32], kind[10] = 0, 0, 1
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 3, 4, 5, 6
    kind[list(b"aeiou")] = 2
    kind[list(MARKS)] = np.arange(7, 7 + len(MARKS))
    return kind


KIND = byte_classes()


def passages(text: bytes | None) -> np.ndarray:
    """One row of features per passage of 64 words of the whole text: hashed
    pairs of neighbouring byte classes, and how much its words repeat.

    A text without words is a single passage of zeros."""
    words = text.split() if text else []
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    n = -(-len(words) // PASSAGE_WORDS)
    raw = np.frombuffer(b" ".join(words), np.uint8)
    kind = KIND[raw]
    # Each byte belongs to the passage of its word.
    at = np.cumsum(raw == 32) // PASSAGE_WORDS
    pair = (kind[:-1].astype(np.uint32) * CLASSES + kind[1:]) * np.uint32(2654435761) >> np.uint32(25)
    counts = np.bincount(at[:-1] * PAIRS + pair, minlength=n * PAIRS)[: n * PAIRS].reshape(n, PAIRS)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :PAIRS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    ids = np.array([hash(w) for w in words])
    home = np.arange(len(ids)) // PASSAGE_WORDS
    size = np.bincount(home)
    out[:, PAIRS] = np.bincount(home[1:], ids[1:] == ids[:-1], minlength=n) / size
    order = np.lexsort((ids, home))
    first = np.ones(len(ids), bool)
    first[1:] = (ids[order][1:] != ids[order][:-1]) | (home[order][1:] != home[order][:-1])
    out[:, PAIRS + 1] = np.bincount(home[order], first) / size
    out[:, PAIRS + 2] = np.log1p(np.bincount(at, minlength=n)[:n] / size) / 4
    out[:, PAIRS + 3] = size / PASSAGE_WORDS
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """encode: features x hidden; look, gate: hidden x attention units."""

    encode: np.ndarray
    encode_bias: np.ndarray
    look: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """x: passages of all bags in turn; starts: first passage of each."""
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ self.encode + self.encode_bias)
        t, g = np.tanh(h @ self.look), sigmoid(h @ self.gate)
        # Scores lie within the norm of attend, so exp() needs no shift.
        e = np.exp(np.clip((t * g) @ self.attend, -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts, axis=0)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "sizes": sizes, "p": sigmoid(z @ self.out + self.out_bias)}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of the fields."""
        f = self.forward(x, starts)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        err = (f["p"] - y) / len(y)
        dz = np.repeat(err[:, None] * self.out, f["sizes"], axis=0)
        pull = (dz * h).sum(axis=1)
        ds = a * (pull - np.repeat(np.add.reduceat(a * pull, starts), f["sizes"]))
        dt, dg = ds[:, None] * self.attend * g * (1 - t**2), ds[:, None] * self.attend * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ self.look.T + dg @ self.gate.T) * (1 - h**2)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ dg, (t * g).T @ ds, f["z"].T @ err, err.sum(keepdims=True)]

    def parts(self) -> list[np.ndarray]:
        return [self.encode, self.encode_bias, self.look, self.gate, self.attend, self.out, self.out_bias]


def train(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, units: int = 12, epochs: int = 30, seed: int = 5) -> AttentionModel:
    """Adam over mini-batches of 64 documents."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = AttentionModel(draw(FEATURES, hidden), np.zeros(hidden), draw(hidden, units), draw(hidden, units), draw(units), draw(hidden), np.zeros(1))
    first, second, step = [np.zeros_like(p) for p in model.parts()], [np.zeros_like(p) for p in model.parts()], 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), 64):
            batch = order[i : i + 64]
            starts = np.cumsum([0] + [len(bags[b]) for b in batch[:-1]])
            step += 1
            for p, m, v, d in zip(model.parts(), first, second, model.gradients(np.concatenate([bags[b] for b in batch]), starts, labels[batch])):
                d = d + 1e-4 * p
                m += 0.1 * (d - m)
                v += 0.001 * (d**2 - v)
                p -= 0.01 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", documents: int = 3000, text_bytes: int = 32 << 20) -> AttentionModel | None:
    """Learns from about ``documents`` rows of ``labels`` (key, 0/1 label),
    drawn by a hash of the key at the labels' own proportions; None where none
    of them names a document.

    Only the drawn labels are broadcast.  A drawn document trains with all its
    passages.  To bound what reaches the driver, fewer are drawn where texts
    are so long that together they would hold more than ``text_bytes``."""
    known = labels.where(quoted(label).isin(0, 1)).select(quoted(key).alias("k"), quoted(label).alias("y"))
    usual = docs.agg(F.avg(F.octet_length(quoted(text)))).first()[0] or 1
    share = 1e6 * min(documents, text_bytes / usual) / max(1, known.count())
    few = known.where(F.pmod(F.xxhash64(F.col("k").cast("string")), F.lit(1_000_000)) < share)
    drawn = docs.select(quoted(key).alias("k"), quoted(text).alias("t")).join(F.broadcast(few), "k")

    def encoded(texts: list[bytes | None]) -> list:
        return [[passages(t).astype(np.float16).tobytes() for t in texts]]

    rows = annotate(drawn, "t", encoded, [T.StructField("bag", T.BinaryType())], keep=["k", "y"]).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (str(r.k), r.y, bytes(r.bag)))
    return train([np.frombuffer(r.bag, np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows], np.array([float(r.y) for r in rows]))


def rate(docs: DataFrame, model: AttentionModel | None, text: str = "text", threshold: float = 0.7, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score`` (belief in label 1, 0 to 1) and ``predicted`` to every row.

    Null and empty texts are scored as one empty passage.  Without a model
    every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes | None]) -> list:
        m = shared.value
        scores = [0.5 if m is None else float(m.forward(passages(t), np.array([0]))["p"][0]) for t in texts]
        return [scores, np.array([s >= threshold for s in scores], np.int32)]

    return annotate(docs, text, predict, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    return rate(docs, model, keep=["doc_id"]).select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")
