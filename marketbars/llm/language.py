"""Language identification with error-correcting output codes.

Every language gets a codeword.  One binary classifier per code bit reads
hashed character n-grams of the whole text, and the decoder picks the codeword
whose bits lose least, each bit weighted by how well it was learnt.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.common import annotate, fold, quoted, table

UNKNOWN = "und"
BINS = 4096


def ngram_profile(text: bytes | None) -> np.ndarray | None:
    """Unit-length square roots of hashed byte 2- to 4-gram counts over the
    letters of the whole text; None where it has no letter."""
    if not text:
        return None
    low = text.decode("utf-8", "replace").lower()
    # Runs of anything but letters become one space.
    letters = np.frombuffer(low.encode("utf-8"), np.uint8)
    is_letter = ((letters >= 97) & (letters <= 122)) | (letters >= 128)
    if not is_letter.any() or not (low.isascii() or any(map(str.isalpha, set(low)))):
        return None
    codes = np.where(is_letter, letters, 32).astype(np.uint32)
    codes = np.concatenate(([32], codes[is_letter | np.roll(is_letter, 1)], [32])).astype(np.uint32)
    two = codes[:-1] * np.uint32(257) + codes[1:]
    three = two[:-1] * np.uint32(263) + codes[2:]
    four = three[:-1] * np.uint32(269) + codes[3:]
    counts = np.zeros(BINS)
    for grams in (two, three, four):
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BINS)
    root = np.sqrt(counts)
    return (root / np.linalg.norm(root)).astype(np.float32)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of +1/-1 bits per class, far apart in Hamming distance.

    Up to five classes use every way to split them in two; more take the best
    of many random codes."""
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 5:
        splits = [[1] + [1 if s >> i & 1 else -1 for i in range(classes - 1)] for s in range(2 ** (classes - 1) - 1)]
        return np.array(splits).T
    bits, rng = int(np.ceil(10 * np.log2(classes))), np.random.default_rng(seed)
    tries = (rng.choice([-1, 1], size=(classes, bits)) for _ in range(200))

    def apart(code: np.ndarray) -> int:
        agree = code @ code.T
        np.fill_diagonal(agree, -bits)
        return -int(agree.max())

    return max(tries, key=apart)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bins x bits
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit's loss
    temperature: float = 4.0
    ambiguous_below: float = 0.6

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language index and its share of belief, 0 to 1."""
        margins = profiles @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        belief = np.exp(-self.temperature * (loss - loss.min(axis=1, keepdims=True)))
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        return best, belief[np.arange(len(best)), best]


def train(profiles: np.ndarray, langs: list[str], steps: int = 300, rate: float = 20.0) -> LanguageModel:
    """Logistic regression for all code bits at once, by gradient descent."""
    names = sorted(set(langs))
    index = {n: i for i, n in enumerate(names)}
    y = np.array([index[x] for x in langs])
    code = codewords(len(names))
    target = code[y]
    # Languages weigh alike however many samples each has.
    share = (1 / np.bincount(y))[y, None] / len(names)
    share, target = share.astype(np.float32), target.astype(np.float32)
    w, b = np.zeros((BINS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    for _ in range(steps):
        pull = share * target / (1 + np.exp(np.clip(target * (profiles @ w + b), -30, 30)))
        w += np.float32(rate) * (profiles.T @ pull - np.float32(1e-5) * w)
        b += np.float32(0.1 * rate) * pull.sum(axis=0)
    right = (np.sign(profiles @ w + b) == target).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(names, code, w, b, trust / trust.sum())


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 400) -> LanguageModel | None:
    """Learns from about ``per_language`` whole texts of each language, drawn
    by a hash of the key; None where no labelled text has a letter.

    The sample is the only thing that reaches the driver: a profile of fixed
    size per drawn text."""
    known = labelled.where(quoted(lang).isNotNull() & quoted(text).isNotNull()).select(
        quoted(key).cast("string").alias("k"), quoted(text).alias("t"), quoted(lang).alias("l")
    )
    sizes = known.groupBy("l").count()
    drawn = known.join(F.broadcast(sizes), "l").where(
        F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < 1_000_000.0 * per_language / F.col("count")
    )

    def profiles(texts: list[bytes | None]) -> list:
        found = [ngram_profile(t) for t in texts]
        return [[None if p is None else p.tobytes() for p in found]]

    rows = annotate(drawn, "t", profiles, [T.StructField("profile", T.BinaryType())], keep=["k", "l"]).where("profile is not null").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.k or "", r.l, bytes(r.profile)))
    return train(np.stack([np.frombuffer(r.profile, np.float32) for r in rows]), [r.l for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row.

    A null or empty text, or one without letters, gets ``und``, score 0 and is
    ambiguous; so does every text when there is no model.  Repeated rows each
    get the same answer."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes | None]) -> list:
        m = shared.value
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for i, t in enumerate(texts):
            p = ngram_profile(t) if m else None
            if p is not None:
                best, share = m.decode(p[None])
                names[i], scores[i] = m.languages[best[0]], float(share[0])
        return [names, scores, [s < (m.ambiguous_below if m else 1) for s in scores]]

    return annotate(docs, text, predict, [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType()),
    ], keep)


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text has a letter, which are those a model can tell."""
    lettered = lambda texts: [[ngram_profile(t) is not None for t in texts]]
    return annotate(docs, text, lettered, [T.StructField("has letters", T.BooleanType())]).where("`has letters`").drop("has letters")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = fit(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")
