"""Finding secrets in texts by regular expressions, with a trigram index to choose the texts.

Every match of a rule holds certain runs of three letters.  The index lists, for
each such trigram, the documents that contain it; a rule is tried only on
documents found in the lists that it needs.  A rule without such trigrams, like
one for plain hexadecimal digits, is tried on every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as parts
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.tables import free_name, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_KEY_MARK = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: All up to the END line, unless another BEGIN or END comes first.
_TO_END = rf"(?:[^-]|-(?!----(?:BEGIN|END)\x20))*+-----END {_KEY_MARK}"
#: Line breaks, also written as escapes, and the marks around lines in quoted mails, comments and source code.
_BREAK = r"""(?:[\s"',;>#*|]|\\+(?:[nrt]|u00[0-9A-Fa-f]{2}))"""
_BASE64 = r"[A-Za-z0-9+/=]"
#: Headers and lines of base64. A key on one line has blanks between its long runs; the run after the long ones may be its last.
_KEY_LINES = (
    rf"(?:{_BREAK}*+(?:(?:Proc-Type|DEK-Info):\x20*[^\s\\]++|(?:Version|Comment|Hash|Charset|MessageID):[^\n\\]*+"
    rf"""|{_BASE64}{{40,}}+(?:{_BREAK}++{_BASE64}{{40,}}+)*+(?:{_BREAK}++{_BASE64}++)?+|=[A-Za-z0-9+/]{{4}}(?!{_BASE64})|{_BASE64}++(?=[\x20\t\r"',;+]*+(?:\n|\\|\Z))))*+"""
)

#: In this order where two secrets start at the same place. The first three are the base rules.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", rf"-----BEGIN {_KEY_MARK}(?:{_TO_END}|{_KEY_LINES})"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("web_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_claim", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

_SPAN = "struct<start:int,place:int,end:int,kind:string>"
#: Spans of a text that are handled together.
_STRETCH = 256

#: Different strings that a part of a pattern may stand for before it counts as unknown.
_MOST_STRINGS = 64

#: All of the lists must have a document; a list is met by any of its sets, a set by all of its trigrams.
TrigramQuery = list[set[frozenset[str]]]


def trigram_query(pattern: str) -> TrigramQuery:
    """The trigrams, in lower case, that every match of a pattern must hold; empty if none is certain."""
    query: TrigramQuery = []

    def strings(item) -> set[str] | None:
        """All strings that an item can stand for, or None if they are too many."""
        kind, value = item
        if kind is parts.LITERAL:
            return {chr(value).lower()}
        if kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is parts.SUBPATTERN:
            return joined(value[3])
        if kind is parts.BRANCH:
            each = [joined(x) for x in value[1]]
            return None if None in each else set().union(*each)
        if kind is parts.MAX_REPEAT and value[:2] == (0, 1) and (found := joined(value[2])) is not None:
            return found | {""}
        return None

    def joined(items) -> set[str] | None:
        found = {""}
        for item in items:
            more = strings(item)
            if more is None or len(found) * len(more) > _MOST_STRINGS:
                return None
            found = {a + b for a in found for b in more}
        return found

    def require(found: set[str]) -> None:
        if all(len(s) >= 3 for s in found):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in found}
            query.append({s for s in sets if not any(other < s for other in sets)})

    run = {""}
    for item in _parser.parse(pattern):
        more = strings(item)
        if more is None or len(run) * len(more) > _MOST_STRINGS:
            require(run)
            run = {""} if more is None else more
        else:
            run = {a + b for a in run for b in more}
    require(run)
    return query


def trigram_postings(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: a row for each trigram that some rule needs and each document that contains it."""
    needed = sorted({t for rule in rules for clause in trigram_query(rule.pattern) for option in clause for t in option})
    lower = docs.select(F.col(id_col), F.lower(text_col).alias("_lower"))
    present = F.array_compact(F.array(*[F.when(F.contains("_lower", F.lit(t)), F.lit(t)) for t in needed]))
    return lower.select(F.explode(present).alias("trigram"), id_col)


def _candidates(postings: DataFrame, rules: tuple[Rule, ...], id_col: str) -> DataFrame:
    """The documents that hold all trigrams of a rule, with the kinds to try on them."""

    def holds(query: TrigramQuery) -> Column:
        met = F.lit(True)
        for clause in query:
            options = [F.size(F.array_intersect("_held", F.array(*map(F.lit, sorted(o))))) == len(o) for o in sorted(clause, key=sorted)]
            met = met & F.exists(F.array(*options), lambda x: x)
        return met

    held = postings.groupBy(id_col).agg(F.collect_set("trigram").alias("_held"))
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(r.kind)) for r in rules if (q := trigram_query(r.pattern))]))
    return held.select(F.col(id_col).alias("_id"), kinds.alias("_kinds")).filter(F.size("_kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once."""
    return F.transform(F.array(value), use)[0]


def _fold(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Goes through an array with a position in a text: ``at``, the last position, and ``out``, what was found, in arrays of bounded size.

    ``step`` takes the position and an item and gives the next position and a found
    ``kind`` or null.  Adding to one long array would copy it for every item.
    """

    def add(seen: Column, item: Column) -> Column:
        at, found = step(seen["at"], item)
        return F.struct(at.alias("at"), F.concat(seen["out"], F.array_compact(F.array(found.cast(kind)))).alias("out"))

    def add_stretch(seen: Column, stretch: Column) -> Column:
        start = F.struct(seen["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
        return _bound(F.aggregate(stretch, start, add), lambda x: F.struct(x["at"].alias("at"), F.concat(seen["out"], F.array(x["out"])).alias("out")))

    def stretches(every: Column) -> Column:
        last = F.floor(F.greatest(F.size(every) - 1, F.lit(0)) / _STRETCH).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(every, i * _STRETCH + 1, _STRETCH))

    return F.aggregate(_bound(items, stretches), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out")), add_stretch)


def _matches(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule in a text: matches from left to right that do not overlap, then those that are long enough."""
    # Each match follows the last one after a gap, whose length gives the position.
    pattern = F.lit(rf"(?s)\G(.*?)({rule.pattern})")
    found = F.arrays_zip(*[F.regexp_extract_all(text, pattern, F.lit(g)).alias(n) for g, n in ((1, "gap"), (2, "hit"), (rule.group + 2, "value"))])

    def step(at: Column, match: Column) -> tuple[Column, Column]:
        start = at + F.length(match["gap"])
        end = start + F.length(match["hit"])
        return end, F.when(F.length(match["value"]) >= rule.least, F.struct(start, F.lit(place), end, F.lit(rule.kind)))

    return F.flatten(_fold(found, _SPAN, step)["out"])


def _with_spans(docs: DataFrame, name: str, rules: tuple[Rule, ...], id_col: str, text_col: str) -> DataFrame:
    candidates = stored(_candidates(trigram_postings(docs, rules, id_col, text_col), rules, id_col), "secret-candidates")
    key, kinds = free_name(docs, "_id"), free_name(docs, "_kinds")
    joined = docs.join(candidates.toDF(key, kinds), F.col(id_col).eqNullSafe(F.col(key)), "left")
    nothing = F.array().cast(f"array<{_SPAN}>")
    each = []
    for place, rule in enumerate(rules):
        listed = F.array_contains(kinds, rule.kind) if trigram_query(rule.pattern) else F.col(text_col).rlike(rule.pattern)
        each.append(F.when(listed, _matches(F.col(text_col), rule, place)).otherwise(nothing))
    return joined.withColumn(name, F.array_sort(F.flatten(F.array(*each)))).drop(key, kinds)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id and ``secrets``, spans with ``start``, ``end`` (exclusive) and ``kind``.

    Positions count code points.  Spans of different kinds may overlap; they are
    ordered by start, then as the rules are.  A missing text has no secrets; repeated
    rows stay.
    """
    found = _with_spans(docs.select(id_col, text_col), "_spans", rules, id_col, text_col)
    spans = F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(id_col, spans.alias("secrets"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind in square brackets; overlapping secrets become one."""
    name = free_name(docs, "_secrets")
    text = F.col(text_col)

    def cover(at: Column, span: Column) -> tuple[Column, Column]:
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.struct(at, span["start"], span["kind"]))

    def write(stretch: Column) -> Column:
        first = stretch[0]["after"]

        def replaced(part: Column) -> Column:
            pieces = F.transform(stretch, lambda s: F.concat(part.substr(s["after"] - first + 1, s["start"] - s["after"]), F.lit("["), s["kind"], F.lit("]")))
            return F.array_join(pieces, "")

        return _bound(text.substr(first + 1, F.element_at(stretch, -1)["start"] - first), replaced)

    def rewrite(covered: Column) -> Column:
        some = F.filter(covered["out"], lambda x: F.size(x) > 0)
        return F.concat(F.array_join(F.transform(some, write), ""), text.substr(covered["at"] + 1, F.length(text)))

    clean = _bound(_fold(F.col(name), "struct<after:int,start:int,kind:string>", cover), rewrite)
    found = _with_spans(docs, name, rules, id_col, text_col)
    return found.withColumn(text_col, F.when(F.size(name) > 0, clean).otherwise(text)).select(docs.columns)
