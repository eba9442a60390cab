"""Format preference pairs as a shared prompt and two completions with loss masks, using only built-in expressions.

A *conversation* is an array of ``role`` and ``text`` structs. The longest common prefix of the chosen and rejected
conversations is rendered once, as the prompt. The remaining turns of each form its completion.

A null conversation is treated as having no turns, a null text as empty, and a null role as ``unknown``. Every input row
produces one output row, including duplicates, and empty input produces none. Nothing is truncated or shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lapledger.llm.frames import select_columns, sanitize_text

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, the role, ``after_role``, the text, ``closing`` and ``separator``.

    The loss mask covers the text and closing marker of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape opening and closing markers in the text by inserting a space, to prevent turn injection."""
        markers = [
            marker for marker in (self.opening, self.closing) if len(marker.strip()) > 1
        ]
        pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        )
        return regexp_replace(text, pattern, "$0 ") if markers else text

    def parts(self, turn: Column) -> Column:
        """Format a turn as a struct of ``header``, ``body`` and a ``trained`` flag for the body."""
        return struct(
            concat(
                lit(self.opening), self.defused(turn["role"]), lit(self.after_role)
            ).alias("header"),
            concat(self.defused(turn["text"]), lit(self.closing)).alias("body"),
            (turn["role"] == self.trained_role).alias("trained"),
        )

    def render(self, parts: Column) -> Column:
        """Render an array of formatted turns as a single string."""
        turns = transform(
            parts,
            lambda part: concat(part["header"], part["body"], lit(self.separator)),
        )
        return array_join(turns, "")

    def mask(self, parts: Column) -> Column:
        """Return the ``start`` and ``end`` of each trained body in the rendered text, as 0-based code point offsets."""

        def accumulate_spans(acc: Column, part: Column) -> Column:
            start = acc["length"] + length(part["header"])
            end = start + length(part["body"])
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(part["trained"], appended).otherwise(acc["spans"])
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = expr(
            "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
        )
        return aggregate(parts, initial, accumulate_spans)["spans"]


def gather_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``turns`` array per ``conv_id``.

    Rows are deduplicated, and those with a null ``conv_id`` are dropped. Turns are sorted by number (nulls first), then
    by role and text. A conversation is one training example, so it must fit in a single row.
    """
    df = select_columns(
        turns, conv_id="conv_id", turn="turn", role="role", text="text"
    ).filter("conv_id IS NOT NULL")
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text")))
    return df.groupBy("conv_id").agg(
        transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias("turns")
    )


def _fill_null_turns(conversation_col: str) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit("unknown"))
        return struct(role.alias("role"), sanitize_text(turn["text"]).alias("text"))

    return coalesce(transform(conversation_col, fill_nulls), array())


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template to rows of ``pair_id`` and the ``chosen`` and ``rejected`` conversations.

    Returns ``pair_id``, ``n_shared_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``
    and ``usable``. The prompt followed by a completion is the full conversation. If both sides continue with the
    trained role, that turn's header is moved to the end of the prompt. A pair is usable if both loss masks are
    non-empty, which is never the case for identical conversations.
    """
    df = select_columns(pairs, pair_id="pair_id", chosen="chosen", rejected="rejected")
    df = df.withColumns({side: _fill_null_turns(side) for side in SIDES})
    # The shorter side is padded with nulls. The appended False is a sentinel for identical conversations.
    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_shared = col("n_shared_turns")
    df = df.withColumn(
        "n_shared_turns", (array_position(turn_matches, False) - 1).cast("int")
    )
    df = df.withColumns(
        {side: transform(side, lambda turn: template.parts(turn)) for side in SIDES}
    )
    chosen_next, rejected_next = (get(side, n_shared) for side in SIDES)
    df = df.withColumn(
        "cue",
        when(chosen_next["trained"] & rejected_next["trained"], chosen_next["header"]),
    )

    def strip_prompt_header(part: Column, index: Column) -> Column:
        return when(
            (index == 0) & col("cue").isNotNull(), part.withField("header", lit(""))
        ).otherwise(part)

    split = df.select(
        "pair_id",
        n_shared,
        concat_ws("", template.render(F.slice("chosen", 1, n_shared)), "cue").alias(
            "prompt"
        ),
        *(
            transform(
                F.slice(side, n_shared + 1, size(side)), strip_prompt_header
            ).alias(side)
            for side in SIDES
        ),
    )
    completion_cols = (
        column
        for side in SIDES
        for column in (
            template.render(col(side)).alias(side),
            template.mask(col(side)).alias(f"{side}_mask"),
        )
    )
    rendered = split.select("pair_id", n_shared, "prompt", *completion_cols)
    return rendered.withColumn(
        "usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )
