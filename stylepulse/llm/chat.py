"""Chat transcripts as training text, with one example for each reply of the assistant.

A conversation is written turn by turn.  Every assistant turn is an example of its
own: its context, all text of the conversation before the reply, is written out
beside it, and only the reply is trained on.  So the examples of a conversation take
space in the square of its length; stored files compress the repeated text well.

Strings that mark turns are escaped inside texts, so no text can end its own turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stylepulse.llm.tables import as_text

_MARK = r"/?(?:s>|INST\]|ROLE\])"
#: Characters of examples that a task holds before it passes them on.
_HELD_CHARS = 1 << 24
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)({_MARK})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_MARK})")
_TURN = re.compile(r"\[INST\](?P<user>.*)\[/INST\]|<s>(?P<assistant>.*)</s>|\[ROLE\](?P<role>.*)\[/ROLE\](?P<text>.*)</s>", re.S)


def escape(text: str) -> str:
    """Puts a backslash into every mark, and one more where there are some already."""
    return _TO_ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A turn as training text, and where the text itself starts and ends in it."""
    text = escape(text or "")
    before, after = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}.get(role, (f"[ROLE]{escape(role or '')}[/ROLE]", "</s>"))
    return before + text + after, len(before), len(before) + len(text)


def parse_turn(segment: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    found = _TURN.fullmatch(segment)
    for role in ("user", "assistant"):
        if found[role] is not None:
            return role, unescape(found[role])
    return unescape(found["role"]), unescape(found["text"])


def _in_order(turns: DataFrame, conv_col: str, *order: str) -> DataFrame:
    return turns.repartition(conv_col).sortWithinPartitions(conv_col, *order)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The transcript, a row for each turn: ``conv_id``, ``position``, ``start``, ``segment``, ``target_start``, ``target_end``, ``context``.

    ``start`` and the target count code points from the start of the
    conversation.  The rows of assistant turns are the examples: ``context`` is all
    text before the turn, and ``context`` and ``segment`` together are the text that
    the target lies in.  Other rows have neither target nor context.  Turns are ordered by turn, then role and text, and
    repeated rows stay.  A missing text is empty; a missing role is an empty name.
    A task holds the text of one conversation at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [conv_col, "position", "start", "segment", "target_start", "target_end", "context"]
        current, position, context = object(), 0, ""

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=range(len(names)), dtype=object).set_axis(names, axis=1)

        for batch in batches:
            rows, held = [], 0
            for conv, role, text in batch.itertuples(index=False):
                conv = None if pd.isna(conv) else conv
                if conv != current:
                    current, position, context = conv, 0, ""
                segment, a, b = format_turn(role, text)
                at = len(context)
                example = (at + a, at + b, context) if role == "assistant" else (None, None, None)
                rows.append((conv, position, at, segment, *example))
                position, context, held = position + 1, context + segment, held + len(segment) + len(example[2] or "")
                if held >= _HELD_CHARS:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    schema = f"{conv_col} string, position long, start long, segment string, target_start long, target_end long, context string"
    written = _in_order(turns, conv_col, turn_col, role_col, text_col).select(as_text(conv_col), role_col, text_col).mapInPandas(run, schema)
    return written.withColumn(conv_col, F.col(conv_col).cast(dict(turns.dtypes)[conv_col]))


def write_out_examples(transcript: DataFrame, examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The context and the reply of chosen examples, put together from the turns alone, for transcripts kept without ``context``."""
    chosen = examples.select(conv_col, F.col("position").alias("example"), "segment")
    before = transcript.select(conv_col, F.struct("position", "segment").alias("turn"))
    joined = chosen.join(before, conv_col).filter(F.col("turn.position") < F.col("example"))
    context = joined.groupBy(conv_col, "example").agg(F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["segment"]), "").alias("context"))
    return chosen.join(context, [conv_col, "example"], "left").select(conv_col, "example", F.coalesce("context", F.lit("")).alias("context"), F.col("segment").alias("reply"))


def digest_conversations(transcript: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What can be read back from a transcript, a row for each conversation.

    ``n_turns`` and ``turns_sha256`` cover roles and texts; ``loss_chars`` and
    ``loss_sha256`` the text under the loss mask, cut out of the written examples, in
    order; ``formatted_chars`` the transcript itself.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        columns = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def row():
            return current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            rows = []
            for conv, segment, target in batch.itertuples(index=False):
                conv = None if pd.isna(conv) else conv
                if state is None or conv != current:
                    if state:
                        rows.append(row())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(segment)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                if not pd.isna(target):
                    target = unescape(target)
                    state[2] += len(target)
                    state[3].update(target.encode("utf-8", "replace"))
                state[4] += len(segment)
            yield pd.DataFrame(rows, columns=range(6), dtype=object).set_axis(columns, axis=1)
        if state:
            yield pd.DataFrame([row()], columns=range(6), dtype=object).set_axis(columns, axis=1)

    schema = f"{conv_col} string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    # Targets are cut out first, so that no context is shuffled.
    target = F.concat("context", "segment").substr((F.col("target_start") + 1).cast("int"), (F.col("target_end") - F.col("target_start")).cast("int"))
    ordered = _in_order(transcript.select(conv_col, "position", "segment", target.alias("target")), conv_col, "position")
    digests = ordered.select(as_text(conv_col), "segment", "target").mapInPandas(run, schema)
    return digests.withColumn(conv_col, F.col(conv_col).cast(dict(transcript.dtypes)[conv_col]))
