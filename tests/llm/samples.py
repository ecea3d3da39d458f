"""Small documents made up for the tests."""

from __future__ import annotations

import random

WORDS = {
    "aa": ["kala", "mira", "sato", "vena", "luno", "tiri", "pamo", "resi", "dolu", "nave"],
    "bb": ["schrk", "wftz", "grumpf", "bzkt", "knorr", "pfelt", "strumm", "zwick", "drampf", "krisk"],
}


def prose(seed: int, n: int, lang: str = "aa") -> str:
    """``n`` words, different for each seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """doc_id, text, source, and columns whose names operators use themselves."""
    texts = [None, "", " \n\t", "...", "kala", prose(1, 80), prose(1, 80), prose(2, 30_000), "ÄÖ é 中文 \U0001f600"]
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", 0.5, "mine", -1) for i, t in enumerate(texts)]
    return rows + rows[5:6]  # one row comes twice


ODD_SCHEMA = "doc_id long, text string, source string, score double, shard string, size int"
