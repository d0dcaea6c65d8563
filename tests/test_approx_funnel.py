"""The sketch-based funnel keeps the exact funnel's cells and stays within its error promise."""

from __future__ import annotations

import math
import os

import pytest

from stylepulse.operators import funnel
from stylepulse.sources.tables import Inputs

KEYS = list(funnel.STYLE_FUNNEL_KEYS)
COUNTS = ("traffic_sessions", "atc_sessions", "purchase_sessions")


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approximate_counts_within_tolerance(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    src = Inputs(spark, path)
    exact = {tuple(r[k] for k in KEYS): r for r in funnel.style_weekly(src.web_events, src.products).collect()}
    approx = {tuple(r[k] for k in KEYS): r for r in funnel.approx_style_weekly(src.web_events, src.products).collect()}
    assert set(exact) == set(approx)
    for c in COUNTS:
        close = 0
        for key, e in exact.items():
            a, x = approx[key][c], e[c]
            if x == 0:
                assert a == 0
            assert abs(a - x) <= 0.15 * x
            close += abs(a - x) <= math.ceil(0.05 * x)
        assert close >= 0.95 * len(exact)
