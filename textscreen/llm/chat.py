"""Chat formatting: validate role order with a state machine and render text with a loss mask.

Implemented entirely with Spark SQL expressions. Input rows have ``conv_id``, ``turn``, ``role``
and ``text`` columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    lag,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from textscreen.errors import ConfigurationError
from textscreen.llm.tables import sanitise_text
from textscreen.operators.ordering import with_row_index
from textscreen.operators.skew import split_hot_keys

# Roles are percent-encoded, so they cannot collide with these two sentinel states.
START, END = "<start>", "<end>"
ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The text format, loss mask settings and allowed role transitions for a conversation.

    A conversation is rendered as ``begin``, its turns and ``end``. A turn is rendered as
    ``turn_start``, the role, ``role_end``, the text and ``turn_end``. The state machine's state is
    the most recent role, and ``transitions`` lists the allowed next states for each state.

    Within a text, ``escape`` is inserted after the first character of every control string, and
    existing escape characters are doubled. This prevents marker injection and is always reversible.
    """

    begin: str = "<s>"
    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    end: str = "</s>"
    control_strings: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<|im_start|>",
        "<|im_end|>",
        "[INST]",
        "[/INST]",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )

    def __post_init__(self):
        if len(self.escape) != 1:
            raise ConfigurationError("The escape must be one character.")
        if any(
            len(marker) < 2 or self.escape in marker for marker in self.control_strings
        ):
            raise ConfigurationError(
                "Control strings need two characters, and not the escape."
            )
        if not any(marker in self.turn_start for marker in self.control_strings):
            raise ConfigurationError("The start of a turn must hold a control string.")
        if not self.role_end:
            raise ConfigurationError("Something must separate a role from its text.")

    def escaped(self, text: Column) -> Column:
        """Return the text with all control strings escaped."""
        prefixes = [
            f"{_escape_regex(marker[0])}(?={_escape_regex(marker[1:])})"
            for marker in self.control_strings
        ]
        pattern = "|".join([*prefixes, _escape_regex(self.escape)])
        return regexp_replace(text, pattern, f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Restore the original text by reversing :meth:`escaped`."""
        return regexp_replace(
            text, f"{_escape_regex(self.escape)}({_escape_regex(self.escape)}?)", "$1"
        )

    def allows(self, state: Column, next_state: Column) -> Column:
        """Return whether the transition from ``state`` to ``next_state`` is allowed."""
        allowed = [
            f"{src} {dst}"
            for src, targets in self.transitions.items()
            for dst in targets
        ]
        return concat_ws(" ", state, next_state).isin(allowed)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Format conversations, returning one row per part of at most ``turns_per_part`` turns.

    A typical conversation is a single part, flagged ``whole``. Very long ones are split across
    tasks, even if their turn numbers are all equal or null. Returns ``conv_id``, a zero-based
    ``part``, the formatted ``text``, its ``segments`` (``text`` and ``loss``) and ``violations``
    (``turn``, ``state`` and ``found``). After a violation the state machine continues from the
    role it found, so invalid conversations are still formatted.

    Every row is a turn; duplicates are kept. Ties on turn number are ordered by role, then text,
    and null turn numbers sort last. A null role or text is treated as an empty string. Rows with a
    null ``conv_id`` form one conversation.
    """
    sanitised = turns.select(
        "conv_id",
        expr(f"turn div {turns_per_part:d}").alias("stretch"),
        col("turn").cast("long"),
        url_encode(sanitise_text("role")).alias("role"),
        sanitise_text().alias("text"),
    )
    # A struct join key is null-safe and avoids shuffling the texts a second time for the join.
    join_key = struct("conv_id", "stretch", "piece")
    by_part = (
        _split_oversized_ranges(sanitised, turns_per_part)
        .withColumn("key", join_key)
        .groupBy("key")
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    parts = by_part.agg(sorted_turns.alias("turns"))
    window = Window.partitionBy("key.conv_id")
    window = window.orderBy(asc_nulls_last("key.stretch"), "key.piece")
    boundaries = by_part.agg(
        F.max(struct("turn", "role"))["role"].alias("exit")
    ).select(
        "key",
        (row_number().over(window) - 1).alias("part"),
        lag("exit", default=START).over(window).alias("entry"),
        lead("exit").over(window).isNull().alias("is_last"),
    )
    formatted = parts.join(boundaries, "key").select(
        "key.conv_id",
        "part",
        ((col("entry") == START) & col("is_last")).alias("whole"),
        _segments(template).alias("segments"),
        _invalid_transitions(template).alias("violations"),
    )
    return formatted.withColumn("text", array_join("segments.text", ""))


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation and add a ``valid`` column.

    Only multi-part conversations are shuffled. Unlike in the input, each entire conversation must
    fit in a single row.
    """
    part_struct = struct("part", "segments", "violations")
    merged = (
        parts.where(~col("whole"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list(part_struct)).alias("parts"))
        .select(
            "conv_id",
            flatten("parts.segments").alias("segments"),
            flatten("parts.violations").alias("violations"),
        )
    )
    return merged.unionByName(parts.where("whole").select(merged.columns)).withColumns(
        {"text": array_join("segments.text", ""), "valid": size("violations") == 0}
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, template.role_end, 1)
        body = substr(turn, length(role) + len(template.role_end) + 1)
        content = template.unescaped(_remove_suffix(body, template.turn_end))
        return struct(url_decode(role).alias("role"), content.alias("text"))

    raw_turns = split(
        _remove_suffix(text, template.end), _escape_regex(template.turn_start)
    )
    return transform(F.filter(raw_turns, lambda _, index: index > 0), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the segments that contribute to the loss and join them without a separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(transform(loss_segments["text"], template.unescaped), "")


def _split_oversized_ranges(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``piece`` index splitting each turn range (``stretch``) every ``max_rows`` rows.

    Only ranges with duplicate turn numbers can exceed the limit. Their rows are ranked with a
    distributed sort.
    """
    skewed, non_skewed = split_hot_keys(df, ["conv_id", "stretch"], max_rows)
    non_skewed = non_skewed.withColumn("piece", lit(0).cast("long"))
    if skewed is None:
        return non_skewed
    # Break ties by source partition ID so the sort can spread even identical rows across tasks.
    sort_key = struct(*df.columns, spark_partition_id().alias("origin"))
    ranked = with_row_index(skewed.select(sort_key.alias("row")), "row", "place")
    pieces = ranked.select("row.*", expr(f"place div {max_rows:d}").alias("piece"))
    return non_skewed.unionByName(pieces.drop("origin"))


def _segments(template: ChatTemplate) -> Column:
    """Build a part's segments: its turns, plus begin and end markers in the first and last part."""

    def make_segment(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def render_turn(turn: Column) -> Column:
        is_loss_role = turn["role"].isin(*template.loss_roles)
        return array(
            make_segment(
                concat(lit(template.turn_start), turn["role"], lit(template.role_end))
            ),
            make_segment(template.escaped(turn["text"]), is_loss_role),
            make_segment(
                lit(template.turn_end), is_loss_role & lit(template.loss_on_turn_end)
            ),
        )

    segments = concat(
        array(make_segment(when(col("entry") == START, template.begin))),
        flatten(transform("turns", render_turn)),
        array(make_segment(when(col("is_last"), template.end))),
    )
    return F.filter(segments, lambda segment: segment["text"] != "")


def _invalid_transitions(template: ChatTemplate) -> Column:
    """Return a part's disallowed role transitions, also checking the final one to ``END``."""

    def make_transition(turn: Column, state: Column, next_state: Column) -> Column:
        return struct(
            turn.alias("turn"), state.alias("state"), next_state.alias("found")
        )

    def get_turn_transition(turn: Column, index: Column) -> Column:
        state = coalesce(get("turns", index - 1)["role"], col("entry"))
        return make_transition(turn["turn"], state, turn["role"])

    last_turn = element_at("turns", -1)
    end_transition = make_transition(
        last_turn["turn"], last_turn["role"], when(col("is_last"), END)
    )
    return F.filter(
        array_append(transform("turns", get_turn_transition), end_transition),
        lambda x: x["found"].isNotNull() & ~template.allows(x["state"], x["found"]),
    )


def _remove_suffix(text: Column, suffix: str) -> Column:
    return left(text, length(text) - len(suffix))


def _escape_regex(literal: str) -> str:
    """Return a Java regular expression that matches the string literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
