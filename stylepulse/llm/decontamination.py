"""Finding test items in a corpus, also with a few letters changed.

If an item stands in a text with at most ``k`` edits, then one of any ``k + 1``
pieces of it stands there unchanged.  All pieces of all items are searched in one
pass over each text, and only around a piece that was found is the edit distance
worked out, with the bit-parallel method of Myers.

Short items are searched for as they are, as whole words.  There, signs between
numbers count too, so that a sum is not found in every list of numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.tables import free_name, stored, as_text

#: Letters of an item for each edit that is allowed.
LETTERS_PER_EDIT = 20
#: Shorter items must stand in a text unchanged and as whole words.
MIN_ITEM_LETTERS = LETTERS_PER_EDIT
#: Letters of test items that are searched for together; more items take more passes.
ITEM_LETTERS_PER_PASS = 20_000_000

_GAP = re.compile(r"[\W_]+")
_SIGNS = re.compile(r"(?<=\w)\s*[+*=<>^×÷]+\s*(?=\w)|(?<=\d)\s*[-/−]\s*(?=\d)|(?<=\d)[.,:](?=\d)")
#: Letters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
_NO_GAP = re.compile(f"(?<={_UNSPACED}) (?={_UNSPACED})")
_WORD_EDGE = re.compile(f" |{_UNSPACED}")


def plain(text: str | None) -> str:
    """Lower case, with one blank for whatever parts words; empty for a missing text."""
    return _GAP.sub(" ", (text or "").lower()).strip()


def plain_with_signs(text: str | None) -> str:
    """Like ``plain``, but signs between numbers are words, and scripts without blanks between words have none."""
    named = _SIGNS.sub(lambda m: f" {''.join(f'sign{ord(c)}' for c in m[0].strip())} ", text or "")
    return _NO_GAP.sub("", plain(named))


def fewest_edits(item: str, text: str) -> int:
    """The edit distance of ``item`` to the part of ``text`` most like it."""
    where: dict[str, int] = {}
    for i, letter in enumerate(item):
        where[letter] = where.get(letter, 0) | 1 << i
    ones, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = ones, 0, len(item)
    best = score
    for letter in text:
        equal = where.get(letter, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        rise = down | ~(zero | up) & ones
        fall = up & zero
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up, down = fall | ~(zero | rise) & ones, rise & zero
    return best


class ItemFinder:
    """Finds items in texts; ``items`` are (id, plain text) pairs, ``short`` ones have signs."""

    def __init__(self, items: list[tuple[int, str]], short: list[tuple[int, str]] | tuple = ()):
        self._items = items
        whole: dict[str, list[int]] = {}
        for key, item in short:
            whole.setdefault(item, []).append(key)
        self._short = ahocorasick.Automaton()
        for item, keys in whole.items():
            self._short.add_word(item, (item, keys))
        if whole:
            self._short.make_automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            parts = len(item) // LETTERS_PER_EDIT + 1
            cuts = [len(item) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[a:b], []).append((number, a))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        if pieces:
            self._pieces.make_automaton()

    def find_short(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, 0) of every short item that stands in the text as whole words."""
        if not len(self._short) or not (text := plain_with_signs(text)):
            return []
        text = f" {text} "
        found: dict[str, list[int]] = {}
        for end, (item, keys) in self._short.iter(text):
            start = end + 1 - len(item)
            if item not in found and _WORD_EDGE.search(text[start - 1 : start + 1]) and _WORD_EDGE.search(text[end : end + 2]):
                found[item] = keys
        return [(key, 0) for keys in found.values() for key in keys]

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of every item in the text, in order of items."""
        text = plain(text)
        if not self._items or not text:
            return []
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self._pieces.iter(text):
            for number, offset in places:
                start = end + 1 - length - offset
                if number in found or (number, start) in tried:
                    continue
                tried.add((number, start))
                item = self._items[number][1]
                allowed = len(item) // LETTERS_PER_EDIT
                part = text[max(0, start - allowed) : start + len(item) + allowed]
                edits = 0 if item in part else fewest_edits(item, part)
                if edits <= allowed:
                    found[number] = edits
        return [(self._items[n][0], found[n]) for n in sorted(found)]


@cache
def _finder(items: tuple[tuple[int, str], ...], short: tuple[tuple[int, str], ...]) -> ItemFinder:
    return ItemFinder(list(items), list(short))


def find_test_items(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row for each document and test item that it holds: the two ids and ``edits``.

    Case, punctuation and spacing do not count.  Items shorter than
    ``MIN_ITEM_LETTERS`` are found only unchanged; they can be common phrases.
    Items without letters and digits are not searched for.  Equal items are all reported.
    """
    letters = tests.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    passes = int(letters // ITEM_LETTERS_PER_PASS) + 1
    doc_type, item_type = dict(docs.dtypes)[id_col], dict(tests.dtypes)[item_col]
    result = None
    for i in range(passes):
        some = tests.filter(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(passes)) == i).select(item_col, item_text_col).collect()
        items = tuple((key, text) for key, raw in some if len(text := plain(raw)) >= MIN_ITEM_LETTERS)
        short = tuple((key, plain_with_signs(raw)) for key, raw in some if 0 < len(plain(raw)) < MIN_ITEM_LETTERS)
        sent = docs.sparkSession.sparkContext.broadcast((items, short))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            finder = _finder(*sent.value)
            for batch in batches:
                rows = [(key, str(item), edits) for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True) for item, edits in finder.find(text) + finder.find_short(text)]
                yield pd.DataFrame(rows, columns=["a", "b", "c"]).set_axis(["doc", "item", "edits"], axis=1)

        hits = docs.select(as_text(id_col), text_col).mapInPandas(search, "doc string, item string, edits int")
        hits = hits.select(F.col("doc").cast(doc_type), F.col("item").cast(item_type), "edits")
        result = hits if result is None else result.union(hits)
    return result.toDF(id_col, item_col, "edits")


def drop_leaks(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item, with their columns as they are.

    A short item that is also a common phrase removes every document with it; leave
    such items out of ``tests`` to keep those.  Rows that share an id go together.
    """
    name = free_name(docs, "_leak")
    leaks = stored(find_test_items(docs, tests, id_col, text_col).select(F.col(id_col).alias(name)).distinct(), "leaks")
    return docs.join(leaks, F.col(id_col).eqNullSafe(F.col(name)), "left_anti")
