"""Made-up text for the tests."""

from __future__ import annotations


def sentence(seed: int, words: int = 60) -> str:
    """Words that differ from seed to seed."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100_003}" for i in range(words))
