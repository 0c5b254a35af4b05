"""Invented prose for the tests."""

import random

WORDS = [a + b for a in ("ta", "re", "mo", "li", "su", "ka", "ne", "po") for b in ("n", "ra", "st", "lo", "mi", "de", "x", "bu")]


def prose(seed: int, words: int) -> str:
    """Invented prose with a full stop after every tenth word."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if i % 10 == 9 else "") for i in range(words))
