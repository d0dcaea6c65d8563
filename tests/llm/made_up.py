"""Made-up prose for the tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "ne", "so", "ti", "ra") for b in ("n", "rum", "st", "lo", "ve", "mer")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))
