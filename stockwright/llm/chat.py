"""Format conversations for training using only built-in Spark functions.

A `ChatTemplate` defines a finite-state machine whose state is the previous turn's role. Each turn is
a transition: it is validated against the template and rendered as segments, each with a flag that
indicates whether it contributes to the training loss.

Control strings in the text are escaped by inserting a backslash after their first character, and
backslashes are doubled. This prevents marker injection and lets `parse_turns` recover every turn exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_STATE = None
_ESCAPE_CHAR = "\\"
# Each conversation is split into parts of 2 ** _PART_BITS consecutive turn numbers.
_PART_BITS = 10
_UNNUMBERED_PART = 2**63 - 1


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, allowed previous states (`after`) and loss mask settings."""

    opening: str
    closing: str
    after: tuple[str | None, ...]
    text_loss: bool = False
    closing_loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format definition. `beginning` is emitted before the first turn.

    `stranger` holds the fallback markers for roles missing from `roles`: the role name goes between the
    first two, and the text between the last two. Every marker must start with one of the `controls`.
    """

    roles: Mapping[str, RoleFormat]
    controls: tuple[str, ...]
    stranger: tuple[str, str, str]
    beginning: str = ""

    def __post_init__(self) -> None:
        reserved = {_ESCAPE_CHAR, *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or _ESCAPE_CHAR in control or reserved & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings may hold no backslash, and their first characters nowhere else"
            )
        openings = [*(role.opening for role in self.roles.values()), self.stranger[0]]
        if not all(
            marker.startswith(self.controls)
            for marker in (*openings, *self.closings, *self.stranger)
        ):
            raise ValueError("every marker must start with a control string")
        if any(
            closing in marker
            for closing in self.closings
            for marker in (*openings, self.stranger[1])
        ):
            raise ValueError("a closing marker may occur in no other kind of marker")
        if any(
            sum(other.startswith(opening) for other in openings) > 1
            for opening in openings
        ):
            raise ValueError("no opening marker may start with another")
        if unknown := {
            state for role in self.roles.values() for state in role.after
        } - {START_STATE, *self.roles}:
            raise ValueError(f"transitions start from unknown roles: {sorted(unknown)}")

    @property
    def closings(self) -> list[str]:
        return [*(role.closing for role in self.roles.values()), self.stranger[2]]


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]", after=(START_STATE,)),
        "user": RoleFormat(
            "[INST]", "[/INST]", after=(START_STATE, "system", "assistant")
        ),
        "assistant": RoleFormat(
            "[REPLY]", "</s>", after=("user", "tool"), text_loss=True, may_end=True
        ),
        "tool": RoleFormat("[TOOL]", "[/TOOL]", after=("assistant", "tool")),
    },
    controls=tuple(
        "<s> </s> [SYS] [/SYS] [INST] [/INST] [REPLY] [TOOL] [/TOOL] [ROLE] [SAYS] [/ROLE]".split()
    ),
    stranger=("[ROLE]", "[SAYS]", "[/ROLE]"),
    beginning="<s>",
)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate and format `turns_df` (`conv_id`, `turn`, `role`, `text`), returning one row per turn.

    The output columns are `conv_id`, `part` (the chunk of the conversation processed by one task), `n_parts`,
    `position` (zero-based), `role`, `in_order`, `may_end` and `segments`, an array of (`text`, `loss`).
    Turns that violate the template's transitions are still formatted, with `in_order` set to false.

    A null text or role is treated as an empty string, and text is never truncated. Turns are ordered by
    number (nulls last), then by role and text. Duplicate rows count as separate turns. Rows with a null
    `conv_id` are dropped, extra columns are ignored, and empty input yields no rows. Very long
    conversations are split across tasks, with only the state carried between parts.
    """
    turn_number = F.col("turn").cast("long")
    normalized_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(
            F.shiftright(turn_number, _PART_BITS), F.lit(_UNNUMBERED_PART)
        ).alias("part"),
        turn_number.alias("turn"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    numbered_df = normalized_df.withColumns(
        {
            "step": F.row_number().over(part_window),
            "previous": F.lag("role").over(part_window),
        }
    )
    role = F.col("role")
    state = F.coalesce("previous", "entry_state")
    allowed_transitions = [
        (role == name) & state.eqNullSafe(source)
        for name, fmt in template.roles.items()
        for source in fmt.after
    ]
    return numbered_df.join(
        _compute_part_start_states(normalized_df), ["conv_id", "part"]
    ).select(
        "conv_id",
        "part",
        "n_parts",
        (F.col("turns_before") + F.col("step") - 1).alias("position"),
        "role",
        reduce(or_, allowed_transitions, F.lit(False)).alias("in_order"),
        _lookup_role_field(template, "may_end", F.lit(False)).alias("may_end"),
        _build_segments(template, state).alias("segments"),
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return one row per conversation: `conv_id`, `text`, `segments`, `valid`, `first_violation` and `complete`.

    `first_violation` is the position of the first out-of-order turn, and `complete` is true if the last
    role is allowed to end a conversation. Nulls and duplicates are handled as in `format_turns`. Use that
    function instead for conversations too large to fit in a single value.
    """
    formatted_df = format_turns(turns_df, template)
    aggregations = [
        F.flatten(
            F.sort_array(F.collect_list(F.struct("position", "segments")))["segments"]
        ).alias("segments"),
        F.bool_and("in_order").alias("valid"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_violation"),
        F.max_by("may_end", "position").alias("complete"),
    ]
    # A single-part conversation is already in one partition, so its text needs no second shuffle.
    single_part_df = (
        formatted_df.filter("n_parts = 1")
        .groupBy("conv_id", "part")
        .agg(*aggregations)
        .drop("part")
    )
    multi_part_df = (
        formatted_df.filter("n_parts > 1").groupBy("conv_id").agg(*aggregations)
    )
    text = F.array_join("segments.text", "").alias("text")
    return single_part_df.union(multi_part_df).select(
        "conv_id", text, "segments", "valid", "first_violation", "complete"
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""
    fallback_opening, fallback_separator, fallback_closing = template.stranger
    opening_pattern = _build_marker_pattern(
        fmt.opening for fmt in template.roles.values()
    )
    header_pattern = f"(?s)^(?:{opening_pattern}|{re.escape(fallback_opening)}(.*?){re.escape(fallback_separator)})"
    role_by_opening = F.create_map(
        *(
            F.lit(value)
            for name, fmt in template.roles.items()
            for value in (fmt.opening, name)
        )
    )

    def parse_turn(turn: Column) -> Column:
        opening = F.regexp_extract(turn, header_pattern, 0)
        unknown_role = F.regexp_extract(turn, header_pattern, 1)
        return F.struct(
            F.coalesce(
                F.try_element_at(role_by_opening, opening),
                unescape_markers(unknown_role),
            ).alias("role"),
            unescape_markers(F.substr(turn, F.length(opening) + 1)).alias("text"),
        )

    turns = F.split(
        F.substr(text, F.lit(len(template.beginning) + 1)),
        _build_marker_pattern(template.closings),
    )
    return F.transform(F.array_remove(turns, ""), parse_turn)


def escape_markers(
    text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Escape backslashes and the template's control strings in `text`."""
    return F.regexp_replace(
        text,
        f"(?s)(?={_build_marker_pattern([_ESCAPE_CHAR, *template.controls])}).",
        r"$0\\",
    )


def unescape_markers(text: Column) -> Column:
    """Reverse the escaping applied by `escape_markers`."""
    return F.when(
        text.contains(_ESCAPE_CHAR), F.regexp_replace(text, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def _build_marker_pattern(markers: Iterable[str]) -> str:
    """Build a longest-match regex for `markers`. A first-character lookahead rejects most positions quickly."""
    markers = sorted(markers, key=len, reverse=True)
    first_chars = "".join(sorted({re.escape(marker[0]) for marker in markers}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, markers))})"


def _compute_part_start_states(turns_df: DataFrame) -> DataFrame:
    """Compute each part's entry state and number of preceding turns, without reading the text column."""
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        F.count("*").alias("turns"),
        F.max(F.struct("turn", "role"))["role"].alias("exit_state"),
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("part")
    unbounded_window = conversation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return parts_df.select(
        "conv_id",
        "part",
        F.lag("exit_state").over(conversation_window).alias("entry_state"),
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        F.count("*").over(unbounded_window).alias("n_parts"),
    )


def _lookup_role_field(template: ChatTemplate, field: str, default: Column) -> Column:
    cases = [
        F.when(F.col("role") == name, getattr(fmt, field))
        for name, fmt in template.roles.items()
    ]
    return F.coalesce(*cases, default)


def _build_segments(template: ChatTemplate, state: Column) -> Column:
    """Build the opening, text and closing segments for the transition from `state` to the turn's role."""
    fallback_opening, fallback_separator, fallback_closing = map(
        F.lit, template.stranger
    )
    no_loss = F.lit(False)
    opening = _lookup_role_field(
        template,
        "opening",
        F.concat(
            fallback_opening,
            escape_markers(F.col("role"), template),
            fallback_separator,
        ),
    )
    segments = [
        (
            F.concat(F.when(state.isNull(), template.beginning).otherwise(""), opening),
            no_loss,
        ),
        (
            escape_markers(F.col("text"), template),
            _lookup_role_field(template, "text_loss", no_loss),
        ),
        (
            _lookup_role_field(template, "closing", fallback_closing),
            _lookup_role_field(template, "closing_loss", no_loss),
        ),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
