"""Texts made up for these tests, built from a small vocabulary."""

from __future__ import annotations

import random

VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "Lo", "mi", "ne", "pu") for b in ("ra", "se", "ti", "vö") for c in ("", "n", "s", "x7")]


def prose(seed: int, n: int) -> str:
    """``n`` words that depend on ``seed`` alone."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def changed(text: str, *places: int) -> str:
    """``text`` with other words at some places."""
    words = text.split(" ")
    for i in places:
        words[i] = f"other{i}"
    return " ".join(words)
