"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Well-formed data is found by fixed patterns.  A character-level bidirectional
LSTM with a CRF on top, trained in numpy on labelled spans, adds what is
written in ways the patterns miss, such as a phone number without its country
code or an address with an accented letter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.common import annotate, quoted, table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's place in KINDS, end

# No match can begin inside a run of digits, so the first pattern looks at
# each run once; possessive runs keep long texts linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Every kind of data named above holds a digit or an at-sign.
EVIDENCE = re.compile(r"[0-9@]")


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(c), 10)) for c in even)) % 10 == 0


def is_card(text: str) -> bool:
    number = digits(text)
    return 14 <= len(number) <= 19 and passes_luhn(number)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def is_phone(text: str) -> bool:
    return 10 <= len(digits(text)) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at-sign and dotted domain, left to right."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def well_formed(text: str) -> list[Span]:
    """Spans found by the fixed patterns, by start and then kind."""
    found = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern, valid in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


# --- the learned tagger ---------------------------------------------------

# Character classes: other, white space, small, capital, digit, non-ASCII, then marks.
SIGNS = "@.-+()_%/=\"'#*:,"
CLASSES = 6 + len(SIGNS)
TAGS = 1 + 2 * len(KINDS)  # outside; then begin and inside of each kind
LENGTH, STRIDE, MARGIN = 64, 32, 24


def char_classes() -> np.ndarray:
    kind = np.zeros(256, np.uint8)
    kind[9:14], kind[32], kind[97:123], kind[65:91], kind[48:58], kind[128:] = 1, 1, 2, 3, 4, 5
    kind[[ord(c) for c in SIGNS]] = np.arange(6, CLASSES)
    return kind


CLASS_OF = char_classes()


def classes(text: str) -> np.ndarray:
    return CLASS_OF[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 255)]


def windows(kinds: np.ndarray) -> np.ndarray:
    """Starts of overlapping windows that cover every digit and at-sign of the
    whole text with ``MARGIN`` characters around each."""
    spots = np.flatnonzero((kinds == 4) | (kinds == 6))
    if not len(spots):
        return spots
    first = np.maximum(spots - MARGIN, 0) // STRIDE
    last = np.maximum(spots + MARGIN - LENGTH, 0) // STRIDE + 1
    return np.unique(np.concatenate([first, last, (first + last) // 2])) * STRIDE


def cut_windows(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of LENGTH values per start; beyond the end stands white space."""
    padded = np.concatenate([values, np.ones(LENGTH + STRIDE, np.uint8)])
    return padded[np.minimum(starts, len(values))[:, None] + np.arange(LENGTH)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Lstm:
    """One direction: class lookup, recurrent weights and bias of four gates."""

    look: np.ndarray
    recur: np.ndarray
    bias: np.ndarray
    seen: list = field(default_factory=list)

    def forward(self, x: np.ndarray, remember: bool = False) -> np.ndarray:
        size = self.recur.shape[0]
        h = c = np.zeros((len(x), size), np.float32)
        out = np.empty((x.shape[1], len(x), size), np.float32)
        self.seen = []
        for t in range(x.shape[1]):
            z = self.look[x[:, t]] + h @ self.recur + self.bias
            gates, new = sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            if remember:
                self.seen.append((h, before, gates, new, squashed))
            out[t] = h = o * squashed
        return out

    def backward(self, x: np.ndarray, dout: np.ndarray) -> list[np.ndarray]:
        size = self.recur.shape[0]
        dlook, drecur, dbias = (np.zeros_like(p) for p in (self.look, self.recur, self.bias))
        dh = dc = np.zeros((len(x), size), np.float32)
        for t in reversed(range(x.shape[1])):
            h, before, gates, new, squashed = self.seen[t]
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            dh = dh + dout[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([np.concatenate([dc * new, dc * before, dh * squashed], 1) * gates * (1 - gates), dc * i * (1 - new**2)], 1)
            dlook += np.eye(CLASSES, dtype=np.float32)[:, x[:, t]] @ dz
            drecur += h.T @ dz
            dbias += dz.sum(0)
            dh, dc = dz @ self.recur.T, dc * f
        return [dlook, drecur, dbias]


@dataclass
class Tagger:
    ahead: Lstm
    back: Lstm
    out: np.ndarray
    out_bias: np.ndarray
    step: np.ndarray  # CRF transition scores, from tag to tag

    def parts(self) -> list[np.ndarray]:
        return [self.ahead.look, self.ahead.recur, self.ahead.bias, self.back.look, self.back.recur, self.back.bias, self.out, self.out_bias, self.step]

    def hidden(self, x: np.ndarray, remember: bool = False) -> np.ndarray:
        return np.concatenate([self.ahead.forward(x, remember), self.back.forward(x[:, ::-1], remember)[::-1]], axis=2)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the CRF's mean negative log likelihood, in the order of parts()."""
        h = self.hidden(x, remember=True)
        score = h @ self.out + self.out_bias
        emit, move = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.step)
        steps, rows = len(h), np.arange(len(x))
        fore, aft = np.empty_like(emit), np.ones_like(emit)
        fore[0] = emit[0] / emit[0].sum(1, keepdims=True)
        for t in range(1, steps):
            fore[t] = (fore[t - 1] @ move) * emit[t]
            fore[t] /= fore[t].sum(1, keepdims=True)
        for t in reversed(range(steps - 1)):
            aft[t] = (emit[t + 1] * aft[t + 1]) @ move.T
            aft[t] /= aft[t].sum(1, keepdims=True)
        dscore = fore * aft
        dscore /= dscore.sum(2, keepdims=True)
        dstep = np.zeros_like(self.step)
        for t in range(steps - 1):
            right = emit[t + 1] * aft[t + 1]
            norm = ((fore[t] @ move) * right).sum(1, keepdims=True)
            dstep += (fore[t] / norm).T @ right * move
            np.add.at(dstep, (y[:, t], y[:, t + 1]), -1)
        dscore[np.arange(steps)[:, None], rows, y.T] -= 1
        dh, half = dscore @ self.out.T, h.shape[2] // 2
        flat = lambda a: a.reshape(-1, a.shape[-1])
        found = self.ahead.backward(x, dh[:, :, :half]) + self.back.backward(x[:, ::-1], dh[::-1, :, half:])
        return [g / len(x) for g in [*found, flat(h).T @ flat(dscore), flat(dscore).sum(0), dstep]]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag sequence of every window (Viterbi)."""
        score = self.hidden(x) @ self.out + self.out_bias
        best, came = score[0], []
        for t in range(1, len(score)):
            ways = best[:, :, None] + self.step
            came.append(ways.argmax(1))
            best = ways.max(1) + score[t]
        tags = np.empty(x.shape, np.uint8)
        tags[:, -1] = best.argmax(1)
        for t in reversed(range(len(came))):
            tags[:, t] = came[t][np.arange(len(x)), tags[:, t + 1]]
        return tags


def train(x: np.ndarray, y: np.ndarray, size: int = 16, steps: int = 300, batch: int = 64, seed: int = 3) -> Tagger:
    """Adam over batches of labelled windows."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    one = lambda: Lstm(draw(CLASSES, 4 * size), draw(size, 4 * size), np.repeat(np.float32([0, 1, 0, 0]), size))
    model = Tagger(one(), one(), draw(2 * size, TAGS), np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32))
    first, second = [np.zeros_like(p) for p in model.parts()], [np.zeros_like(p) for p in model.parts()]
    for k in range(1, steps + 1):
        rows = rng.integers(0, len(x), batch)
        for p, m, v, d in zip(model.parts(), first, second, model.gradients(x[rows], y[rows])):
            d = np.clip(d, -5, 5)
            m += 0.1 * (d - m)
            v += 0.01 * (d**2 - v)
            p -= 0.02 * (1 - 0.9 * k / steps) * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-7)
    model.ahead.seen = model.back.seen = []
    return model


def vary(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its data rewritten in ways the patterns miss: numbers
    with other separators or no country code, accents in addresses."""
    out, moved, done = "", [], 0
    for a, k, b in spans:
        if a < done:
            continue
        old = text[a:b]
        if k == 0:
            new = old.replace("@", rng.choice(["é@", "ü@", "@"]), 1)
        elif k == 2:
            d = digits(old)
            new = rng.choice([".", "/", " - "]).join(d[i : i + 4] for i in range(0, len(d), 4))
        elif k == 3:
            d = digits(old)[-10:]
            new = str(rng.choice([f"({d[:3]}) {d[3:6]}-{d[6:]}", f"{d[:3]}-{d[3:6]}-{d[6:]}", f"{d[:3]}.{d[3:6]}.{d[6:]}"]))
        else:
            new = old
        out += text[done:a]
        moved.append((len(out), k, len(out) + len(new)))
        out, done = out + new, b
    return out + text[done:], moved


def labelled_windows(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    kinds, tags = classes(text), np.zeros(len(text), np.uint8)
    for a, k, b in spans:
        tags[a], tags[a + 1 : b] = 1 + 2 * k, 2 + 2 * k
    starts = windows(kinds)
    y = cut_windows(tags, starts)
    y[starts[:, None] + np.arange(LENGTH) >= len(text)] = 0
    return cut_windows(kinds, starts), y


def fit(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 20_000, max_windows: int = 6_000) -> Tagger | None:
    """Learns from the well-formed spans of about ``documents`` whole texts,
    drawn by a hash of the key, each also rewritten by :func:`vary`.

    At most ``max_windows`` labelled windows reach the driver.  None where the
    sample holds no personal data."""
    share = 1e6 * documents / max(1, docs.select(quoted(key)).count())
    drawn = docs.select(quoted(key).alias("k"), quoted(text).alias("t")).where(
        (F.pmod(F.xxhash64(F.col("k").cast("string")), F.lit(1_000_000)) < share) & F.col("t").rlike("[0-9@]")
    )

    def label(texts: list[bytes | None]) -> list:
        made = []
        for raw in texts:
            whole = raw.decode("utf-8", "replace")
            spans = well_formed(whole)
            rng = np.random.default_rng(len(raw))
            sets = [labelled_windows(whole, spans)] + [labelled_windows(*vary(whole, spans, rng))] * bool(spans)
            made.append([np.concatenate([x, y], axis=1).tobytes() for x, y in sets for x, y in zip(x[:, None], y[:, None])])
        return [made]

    found = annotate(drawn, "t", label, [T.StructField("w", T.ArrayType(T.BinaryType()))], keep=[])
    rows = sorted(bytes(r.w) for r in found.select(F.explode("w").alias("w")).distinct().orderBy(F.xxhash64("w")).limit(max_windows).collect())
    if not rows:
        return None
    both = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 2, LENGTH)
    return train(both[:, 0], both[:, 1]) if both[:, 1].any() else None


def tagged_spans(tags: np.ndarray) -> list[Span]:
    """Runs of one kind, a begin tag opening a new one."""
    kind = (tags.astype(int) + 1) // 2
    opens = (kind > 0) & ((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1))
    closes = np.flatnonzero((kind > 0) & (np.append(opens[1:], True) | (np.append(kind[1:], 0) != kind))) + 1
    return [(int(a), int(kind[a]) - 1, int(b)) for a, b in zip(np.flatnonzero(opens), closes)]


def plausible(text: str, kind: int) -> bool:
    """Whether what the tagger marked can be data of its kind at all."""
    if kind == 0:
        name, _, domain = text.partition("@")
        return bool(name.strip()) and "." in domain.strip()
    if kind == 1:
        return bool(IP.fullmatch(text)) and is_ip(text)
    return is_card(text) if kind == 2 else is_phone(text) and text[-1].isdigit()


def added(model: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans the tagger adds to each text's known ones.

    Windows overlap; each character takes its tag from the window in which it
    lies farthest from an edge.  Spans that touch a known one are left out."""
    kinds = [classes(t) for t in texts]
    starts = [windows(k) for k in kinds]
    cuts = np.concatenate([cut_windows(k, s) for k, s in zip(kinds, starts)])
    tags = np.concatenate([model.decode(cuts[i : i + 4096]) for i in range(0, len(cuts), 4096)])
    centred, out, row = np.minimum(np.arange(LENGTH), np.arange(LENGTH)[::-1]), [], 0
    for text, at, base in zip(texts, starts, known):
        best, whole = np.full(len(text) + LENGTH + STRIDE, -1, np.int8), np.zeros(len(text) + LENGTH + STRIDE, np.uint8)
        for s in at:
            nearer = centred > best[s : s + LENGTH]
            best[s : s + LENGTH][nearer], whole[s : s + LENGTH][nearer] = centred[nearer], tags[row][nearer]
            row += 1
        taken = np.zeros(len(text) + 1, bool)
        for a, _, b in base:
            taken[a:b] = True
        out.append([(a, k, b) for a, k, b in tagged_spans(whole[: len(text)]) if not taken[a:b].any() and plausible(text[a:b], k)])
    return out


def find(docs: DataFrame, model: Tagger | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds counts per kind, a digest of the well-formed spans and all spans as
    ``kind:start:end`` in code points, to every row.

    A null text counts as empty.  Without a model only well-formed data is
    found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(raw: list[bytes | None]) -> list:
        texts = [(t or b"").decode("utf-8", "replace") for t in raw]
        base = [well_formed(t) if EVIDENCE.search(t) else [] for t in texts]
        spans = list(base)
        some = [i for i, t in enumerate(texts) if EVIDENCE.search(t)]
        if some and shared.value:
            for i, more in zip(some, added(shared.value, [texts[i] for i in some], [base[i] for i in some])):
                spans[i] = sorted(base[i] + more)
        counts = [[sum(s[1] == k for s in found) for found in spans] for k in range(len(KINDS))]
        return [*(np.array(c, np.int64) for c in counts), [hashlib.sha256(written(b).encode()).hexdigest() for b in base], [written(s) for s in spans]]

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
    return annotate(docs, text, search, fields + [T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())], keep)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, folder, "documents")
    return find(docs, fit(docs), keep=["doc_id"])
