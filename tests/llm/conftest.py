"""Small tables for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from made_up import prose  # the folder is on the path only now

@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a missing text, empty and blank ones, copies, near copies, a repeated row and columns that clash with internal names."""
    base = prose(1, 300)
    near = base.replace(" ", " new ", 2)
    texts = [None, "", " \n\t ", "One", "A b  c d", base, base, base.upper(), near, prose(2, 80), prose(3, 9000), "é ß 中 🙂 " * 30, prose(4, 60) + "\n\n  x\t\n"]
    rows = [(i * 3, t, "x", 1, i, 0) for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, part int, _measures int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id < 0")
