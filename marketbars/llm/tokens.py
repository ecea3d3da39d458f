"""Token counts by a subword tokenizer compiled to transducers.

Two transducers run one after the other.  The first reads characters by class
and marks where the tokenizer's words end.  The second reads the bytes of the
words; each of its transitions says by how much the number of tokens changes.
A state stands for all that byte-pair merges can still depend on: for every
place at which a longer piece may have begun, how far into the vocabulary the
bytes since then lead, the piece that ends there, and the tokens before it.
Transitions are worked out when a text first needs them, and kept.

Texts are cut into chunks of equal length, in the midst of words too.  What a
chunk does is a map from entry states to exit states and token counts; all
entry states agree once a word has ended.  Chunks run side by side, and their
maps are composed pairwise, then the pairs, until one is left for each text.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections import defaultdict
from functools import cache, lru_cache
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from marketbars.llm.common import annotate, table

# How the supported tokenizers cut words: contractions, runs of letters, single
# digits, runs of other signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTED = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, DIGIT, SIGN = 1, 2, 3, 4

WORD_END = "</w>"
LAST = 256  # added to the last byte of a word
NEVER = 1 << 40
ROOT, START = 0, 1

CHUNK = 512
SLICE = 4 << 20  # bytes of text worked on at once
MOST_STATES = 1 << 18  # beyond this the next slice compiles anew
FIELDS = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for:
    printable Latin-1 characters are themselves, the rest follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class Merges:
    """Byte-pair merges, and which pieces they leave side by side."""

    def __init__(self, model: dict):
        letters, ids = byte_letters(), model["vocab"]
        self.rank, self.parts, self.ranks = {}, {}, defaultdict(list)
        for rank, (a, b) in enumerate(model["merges"]):
            self.rank[ids[a], ids[b]] = rank
            self.parts[ids[a + b]] = (ids[a], ids[b])
            self.ranks[ids[a]].append(rank)
        self.spelling = {}
        for piece, i in ids.items():
            signs = [letters[c] for c in piece.removesuffix(WORD_END)]
            if piece.endswith(WORD_END):
                signs[-1] += LAST
            self.spelling[i] = signs

    @cache
    def edge(self, piece: int, side: int) -> tuple[tuple[int, int], ...]:
        """Pieces that stand at one side of ``piece`` while it is merged, from
        the single byte up, each with the rank of the merge that takes it in."""
        if piece not in self.parts:
            return ((piece, NEVER),)
        *lower, (part, _) = self.edge(self.parts[piece][side], side)
        return (*lower, (part, self.rank[self.parts[piece]]), (piece, NEVER))

    @cache
    def reach(self, piece: int) -> tuple[tuple[int, int], ...]:
        """What ``piece`` could have merged with on its right: pieces at its
        edge, each with the first of its merges that comes too late.  Pieces
        of equal reach are alike to all that follows them."""
        found = []
        for part, until in self.edge(piece, 1):
            ranks = self.ranks[part]
            if timely := bisect_left(ranks, until):
                found.append((part, ranks[timely] if timely < len(ranks) else NEVER))
        return tuple(found)

    def apart(self, before: tuple[tuple[int, int], ...], piece: int) -> bool:
        """Whether ``piece`` stays apart from one of reach ``before``.  Lower
        ranks go first, and the leftmost of equal ones."""
        for there, until in self.edge(piece, 0):
            for part, late in before:
                rank = self.rank.get((part, there), NEVER)
                if rank < late and rank <= until and rank < NEVER:
                    return False
        return True

    @cache
    def reached(self, piece: int) -> bool:
        """Whether merging the piece's own bytes gives the piece: its parts are
        reached, and no merge across their border comes before its own."""
        if piece not in self.parts:
            return True
        (a, b), own = self.parts[piece], self.rank[self.parts[piece]]
        early = lambda part, late, there, until: self.rank.get((part, there), NEVER) < min(late, until + 1, own)
        return self.reached(a) and self.reached(b) and not any(early(*x, *y) for x in self.edge(a, 1) for y in self.edge(b, 0))


class Compiled:
    """Both transducers of one tokenizer, given as the text of its JSON file."""

    def __init__(self, source: str):
        self.tokenizer, spec = Tokenizer.from_str(source), json.loads(source)
        if WORDS not in json.dumps(spec["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\") or spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("only byte-level BPE tokenizers with word ends and the known word pattern can be compiled")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.classes = np.zeros(0x110000, np.uint8)
        self.merges = Merges(spec["model"])
        self.below, self.piece = [{}], [None]  # the vocabulary as a tree of symbols
        for i, signs in self.merges.spelling.items():
            node = ROOT
            for sign in signs:
                if sign not in self.below[node]:
                    self.below[node][sign] = len(self.below)
                    self.below.append({})
                    self.piece.append(None)
                node = self.below[node][sign]
            self.piece[node] = i
        self.bits = 1 + max(map(len, self.merges.spelling.values())).bit_length()  # room for a change of the count
        self.start_anew()

    def start_anew(self) -> None:
        start = ((ROOT, (), 0),)
        self.states, self.number = [None, start], {start: START}
        self.moves = np.zeros((1024, 64), np.int32)
        self.symbols, self.column = [], np.full(2 * LAST, -1, np.int16)  # symbols met so far have a column each

    # Characters to words

    def normal(self, text: str) -> str:
        """Composed and lower case, as the tokenizer's normaliser leaves it but
        for white space.  Only sigma has a lower case that depends on its place."""
        if text.isascii() or ("\u03a3" not in text and is_normalized("NFC", text)):
            return text.lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def class_of(self, char: str) -> int:
        """A character's class, as the tokenizer's own splitter sees it."""
        pieces = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        if not pieces(char):
            return SPACE
        return LETTER if pieces("a" + char) == 1 else SIGN if pieces("!" + char) == 1 else DIGIT

    def read_words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all words, ``LAST`` added where one ends, and for every
        byte of the text how many of them come before it."""
        data = np.frombuffer(text.encode(), np.uint8)
        chars = data if len(data) == len(text) else np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self.classes[chars]
        if not kinds.all():
            for c in np.unique(chars[kinds == 0]).tolist():
                self.classes[c] = self.class_of(chr(c))
            kinds = self.classes[chars]
        ends = kinds != np.append(kinds[1:], SPACE)
        ends |= kinds == DIGIT
        marks = np.flatnonzero(chars == ord("'"))
        marks = marks[(marks == 0) | (kinds[marks - 1] != SIGN)]
        padded = np.append(chars, np.zeros(2, chars.dtype))
        for tail in CONTRACTED:
            here = marks[np.logical_and.reduce([padded[marks + 1 + k] == ord(c) for k, c in enumerate(tail)])]
            ends[here], ends[here + len(tail)] = False, True
        if chars is not data:
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            wide = np.zeros(len(data), bool)
            wide[np.append(starts[1:], len(data))[ends] - 1] = True
            ends, kinds = wide, np.repeat(kinds, np.diff(np.append(starts, len(data))))
        inside = kinds != SPACE
        return data[inside] + ends[inside] * np.uint16(LAST), np.append(0, np.cumsum(inside))

    # Words to numbers of tokens

    def columns(self, symbols: np.ndarray) -> np.ndarray:
        """Where the table of transitions keeps each symbol."""
        for symbol in np.flatnonzero((np.bincount(symbols, minlength=2 * LAST) > 0) & (self.column < 0)).tolist():
            self.column[symbol] = len(self.symbols)
            self.symbols.append(symbol)
        while len(self.symbols) > self.moves.shape[1]:
            self.moves = np.hstack([self.moves, np.zeros((len(self.moves), 64), np.int32)])
        return self.column[symbols]

    def compile(self, state: int, column: int) -> None:
        """Works out one transition.

        Just one vocabulary piece ends here that merges would leave beside the
        piece before it; that one is the last token so far."""
        open_places, symbol = [], self.symbols[column]
        for node, before, tokens in self.states[state]:
            node = self.below[node].get(symbol)
            if node is None:
                continue
            piece = self.piece[node]
            if piece is not None and self.merges.reached(piece) and self.merges.apart(before, piece):
                last, total = piece, tokens + 1
            if self.below[node]:
                open_places.append((node, before, tokens))
        after = START
        if symbol < LAST:
            found = (*[(node, before, tokens - total) for node, before, tokens in open_places], (ROOT, self.merges.reach(last), 0))
            after = self.number.setdefault(found, len(self.states))
            if after == len(self.states):
                self.states.append(found)
                if after == len(self.moves):
                    self.moves = np.concatenate([self.moves, np.zeros_like(self.moves)])
        self.moves[state, column] = (after << self.bits) + total + (1 << self.bits - 1)

    def run(self, columns: np.ndarray, state: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs many stretches of text side by side, each from a state of
        its own; returns their exit states and token counts."""
        order = np.argsort(start - stop, kind="stable")
        state, start, length = state[order], start[order], (stop - start)[order]
        count, step = np.zeros(len(order), np.int64), 0
        while running := int(np.searchsorted(-length, -step)):
            now, read = state[:running], columns[start[:running] + step]
            move = self.moves[now, read]
            if not move.all():
                for s, r in {*zip(now[move == 0].tolist(), read[move == 0].tolist())}:
                    self.compile(s, r)
                move = self.moves[now, read]
            state[:running] = move >> self.bits
            count[:running] += (move & (1 << self.bits) - 1) - (1 << self.bits - 1)
            step += 1
        back = np.argsort(order)
        return state[back], count[back]

    def compose(self, columns: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Maps of neighbouring chunks as one.

        A map is (start, stop, exit, count): symbols that still wait for an
        entry state, then the exit state and the tokens after them.  Exit 0
        says that no word ends in the chunk, so that all of it waits."""
        known = a[2] > 0
        out = np.where(known, a, [a[0], b[1], b[2], b[3]])
        state, count = self.run(columns, a[2][known], b[0][known], b[1][known])
        out[2][known] = np.where(b[2][known] > 0, b[2][known], state)
        out[3][known] += count + b[3][known]
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.start_anew()
        special = np.array([len(self.special.findall(t)) if "<" in t else 0 for t in texts], np.int64)
        plain = [self.special.sub("\n", t) if n else t for t, n in zip(texts, special)]
        plain = [self.normal(t) for t in plain]
        symbols, before = self.read_words("\n".join(plain))
        sizes = np.array([len(t.encode()) + 1 for t in plain])
        bounds = before[np.append(0, np.minimum(np.cumsum(sizes), len(before) - 1))]
        chunks = -(-np.diff(bounds) // CHUNK)
        text = np.repeat(np.arange(len(texts)), chunks)
        place = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = bounds[text] + place * CHUNK
        stop = np.minimum(start + CHUNK, bounds[text + 1])
        ends = np.append(np.flatnonzero(symbols >= LAST) + 1, len(symbols) + 1)
        known = np.where(place == 0, start, ends[np.searchsorted(ends, start, "right")])
        reset = known <= stop
        known = np.minimum(known, stop)
        columns = self.columns(symbols)
        state, count = self.run(columns, np.full(len(text), START), known, stop)
        maps = np.array([start, known, np.where(reset, state, 0), np.where(reset, count, 0)])
        while len(text) and place.max():
            left = np.flatnonzero((place % 2 == 0) & np.append(text[1:] == text[:-1], False))
            maps[:, left] = self.compose(columns, maps[:, left], maps[:, left + 1])
            even = place % 2 == 0
            maps, text, place = maps[:, even], text[even], place[even] // 2
        special[text] += maps[3]
        return special


@lru_cache(maxsize=2)
def compiled(source: str) -> Compiled:
    """Compiled tokenizers stay with their worker process."""
    return Compiled(source)


def slices(texts: list[bytes | None]):
    """Neighbouring texts of about ``SLICE`` bytes together."""
    some, size = [], 0
    for t in texts:
        some.append((t or b"").decode())
        size += len(t or b"")
        if size >= SLICE:
            yield some
            some, size = [], 0
    if some:
        yield some


def count_tokens(docs: DataFrame, text: str = "text", tokenizer: str | None = None, limit: int = 2048, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) to every row; a null text counts as empty.

    ``tokenizer`` is the path of a JSON file, by default ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names.  Counts are those of the
    ``tokenizers`` library without tokens added around a text; the names of
    special tokens count as one token each.  Columns that have the new names
    are replaced, all others stay."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(texts: list[bytes | None]) -> list:
        found = np.concatenate([compiled(shared.value).count(some) for some in slices(texts)])
        return [[len(t or b"") for t in texts], found, found > limit]

    return annotate(docs, text, count, FIELDS, keep)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens."""
    return count_tokens(table(spark, folder, "documents"), keep=["doc_id"])
