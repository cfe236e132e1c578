"""Format conversations for training in pure Spark SQL, using a state machine over roles."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from weatherframe.operators.frames import named_struct, with_column_evaluated_once
from weatherframe.operators.keyed import broadcast_if_small, lookup_join
from weatherframe.storage.scratch import checkpoint

REJECTED = "rejected"
BLOCK_TURNS = 256

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_PART_KEY = ["conversation", "part"]

# An optional system turn, then alternating user and assistant turns. The assistant may call tools.
_DEFAULT_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed role transitions, turn formatting and loss masking for a conversation.

    ``transitions`` maps a state and a role to the next state; its first key is the initial state.
    Any unlisted role leads to the absorbing ``rejected`` state. A turn is rendered as ``opening``,
    the role, ``separator``, the text and ``closing``. To prevent turn injection, the ``escape``
    character and any ``control_strings`` in a text are replaced with ``escape`` plus a digit.
    """

    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: _DEFAULT_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)
    loss_roles: tuple[str, ...] = ("assistant",)
    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    control_strings: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"

    def __post_init__(self) -> None:
        reserved = self._reserved(in_role=True)
        if len(self.escape) != 1 or len(reserved) > 10 or not all(reserved):
            raise ValueError(
                "Use one escape character and at most eight control strings."
            )
        if any(map(str.isdigit, "".join(reserved))) or self.escape in "".join(
            reserved[1:]
        ):
            raise ValueError("Digits and the escape character are kept for escaping.")
        for marker in (self.opening, self.closing):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could forge it."
                )
        for marker in (self.separator, self.closing):
            if any(marker.endswith(marker[:n]) for n in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could run into it."
                )

    def _reserved(self, in_role: bool) -> tuple[str, ...]:
        return (
            self.escape,
            *self.control_strings,
            *([self.separator] if in_role else []),
        )

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """Escape all control strings in the text."""
        for digit, reserved in enumerate(self._reserved(in_role)):
            text = replace(text, lit(reserved), lit(f"{self.escape}{digit}"))
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        """Restore the original text. This is the exact inverse of :meth:`escaped`."""
        for digit, reserved in reversed(list(enumerate(self._reserved(in_role)))):
            text = replace(text, lit(f"{self.escape}{digit}"), lit(reserved))
        return text

    def segments(self, role: Column, text: Column) -> list[tuple[str, Column, Column]]:
        """Return the kind, text and loss flag for each segment of a turn."""
        escaped_role = self.escaped(role, in_role=True)
        return [
            (
                "header",
                concat(lit(self.opening), escaped_role, lit(self.separator)),
                lit(False),
            ),
            ("content", self.escaped(text), role.isin(*self.loss_roles)),
            ("closing", lit(self.closing), lit(False)),
        ]

    def states(self) -> list[str]:
        """Return all state names, starting with the initial state."""
        targets = (
            state for by_role in self.transitions.values() for state in by_role.values()
        )
        return list(dict.fromkeys([*self.transitions, *targets, REJECTED]))

    def next_state(self, state: Column, role: Column) -> Column:
        """Apply one transition, with states represented as indices into :meth:`states`."""
        states = self.states()
        roles = sorted(
            {role for by_role in self.transitions.values() for role in by_role}
        )
        transitions = [self.transitions.get(name, {}) for name in states]
        role_keys = [None, *roles]
        table = [
            [states.index(by_role.get(name, REJECTED)) for name in role_keys]
            for by_role in transitions
        ]
        return lit(table)[state][array_position(lit(roles), role).cast("int")]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as conversations, splitting long ones into parts.

    Returns one row per ``block_turns`` turns of a conversation, with ``conv_id``, a zero-based
    ``part`` index, ``n_parts``, the ``formatted`` text and its ``segments``. ``valid`` is true if no
    turn in the conversation was rejected, and ``complete`` is true if it ends in a final state.
    Invalid and incomplete conversations are still formatted.

    Each turn produces three segments, with ``kind`` header, content and closing. Each segment has
    a zero-based ``position`` in the conversation, the ``role``, the rendered ``text``, the ``state``
    after the turn, and a ``loss`` flag that is set for content from the template's loss roles.

    Single-part conversations are shuffled once. Longer ones are sorted globally and split by
    position, so no group exceeds one part, regardless of turn numbering. Each part is reduced to a
    mapping from every possible entry state to its exit state. Composing these mappings gives each
    part its actual entry state.

    Null texts and roles are treated as empty strings. Turns are ordered by number (nulls last),
    then by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turns_df = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        col("role").cast("string"),
        col("text").cast("string"),
    ).fillna("", ["role", "text"])
    n_parts = ceil(count("*") / block_turns).cast("int").alias("n_parts")
    multipart = broadcast_if_small(
        turns_df.groupBy("conversation").agg(n_parts).filter(col("n_parts") > 1)
    )
    parts = _build_single_parts(
        lookup_join(turns_df, multipart, ["conversation"], "left_anti"), template
    )
    if max_parts := multipart.agg(F.max("n_parts")).first()[0]:
        multipart_turns = _with_positions(
            lookup_join(turns_df, multipart, ["conversation"], "inner")
        )
        parts = parts.unionByName(
            _split_into_parts(multipart_turns, template, block_turns, max_parts)
        )

    state_names = lit(template.states())
    states = _prefix_scan(col("turns.role"), col("state"), template.next_state)
    parts = parts.withColumn("states", states)
    last_state = state_names[col("last_state")]

    def build_segments(turn: Column, index: Column) -> Column:
        role = turn["role"]
        state = state_names[col("states")[index + 1]]
        rendered = template.segments(role, turn["text"])
        start = (col("part").cast("long") * block_turns + index) * len(rendered)
        segments = (
            named_struct(
                position=start + offset,
                role=role,
                kind=kind,
                text=text,
                loss=loss,
                state=state,
            )
            for offset, (kind, text, loss) in enumerate(rendered)
        )
        return array(*segments)

    parts = with_column_evaluated_once(
        parts, "segments", flatten(transform("turns", build_segments))
    )
    return parts.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        array_join("segments.text", "").alias("formatted"),
        "segments",
        (last_state != REJECTED).alias("valid"),
        last_state.isin(*template.final_states).alias("complete"),
    )


def explode_segments(parts: DataFrame) -> DataFrame:
    """Explode the output of :func:`format_chats` into one row per segment."""
    return parts.select("conv_id", inline("segments"), "valid", "complete")


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation losslessly back into its turns (role, text)."""

    def parse_turn(rendered: Column) -> Column:
        body = substr(rendered, lit(len(template.opening) + 1))
        role = substring_index(body, template.separator, 1)
        text = substr(body, length(role) + len(template.separator) + 1)
        return named_struct(
            role=template.unescaped(role, in_role=True), text=template.unescaped(text)
        )

    closing_pattern = "".join(
        f"\\x{{{ord(character):x}}}" for character in template.closing
    )
    return transform(array_remove(split(formatted, closing_pattern), ""), parse_turn)


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the segments flagged with ``loss``, without a separator, and unescape the text."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(array_join(loss_segments["text"], ""))


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _part_index(index_column: str, part_size: int) -> Column:
    return (
        call_function("div", col(index_column), lit(part_size))
        .cast("int")
        .alias("part")
    )


def _build_single_parts(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build one part per conversation, with its ``turns``, entry ``state`` and ``last_state``."""
    last_state = aggregate("turns.role", lit(0), template.next_state)
    return (
        df.groupBy("conversation")
        .agg(_collect_sorted(*_TURN_SORT_COLUMNS).alias("turns"))
        .withColumns({"part": lit(0), "n_parts": lit(1)})
        .withColumns({"state": lit(0), "last_state": last_state})
    )


def _split_into_parts(
    df: DataFrame, template: ChatTemplate, block_turns: int, max_parts: int
) -> DataFrame:
    """Split conversations by ``position``, returning the columns of :func:`_build_single_parts`."""
    df = df.withColumn("part", _part_index("position", block_turns))
    all_states = lit(list(range(len(template.states()))))
    exit_states = transform(
        all_states, lambda state: aggregate("roles", state, template.next_state)
    )
    by_part = df.groupBy(*_PART_KEY)
    roles = by_part.agg(_collect_sorted("position", "role")["role"].alias("roles"))
    part_transitions = roles.select(*_PART_KEY, exit_states.alias("exits"))
    parts = by_part.agg(
        _collect_sorted(*_TURN_SORT_COLUMNS).alias("turns"),
        F.max("n_parts").alias("n_parts"),
    )
    return parts.join(
        _propagate_states(part_transitions, max_parts, max(block_turns, 2)), _PART_KEY
    )


def _with_positions(df: DataFrame) -> DataFrame:
    """Add each row's ``position`` within its conversation, using one distributed sort."""
    # Row ids let the sort spread duplicates across partitions. Checkpoint them so retries agree.
    row_id = monotonically_increasing_id()
    sorted_df = checkpoint(df.withColumn("tag", row_id)).orderBy(
        "conversation", *_TURN_SORT_COLUMNS, "tag"
    )
    sorted_df = checkpoint(
        sorted_df.withColumns({"tag": row_id, "run": spark_partition_id()})
    )

    keys = ["conversation", "run"]
    run_stats = sorted_df.groupBy(*keys).agg(
        count("*").alias("size"), F.max("tag").alias("last_tag")
    )
    last_position = (
        F.sum("size").over(Window.partitionBy("conversation").orderBy("run")) - 1
    )
    offsets = run_stats.select(*keys, (last_position - col("last_tag")).alias("shift"))
    with_offsets = lookup_join(sorted_df, broadcast_if_small(offsets), keys, "inner")
    return with_offsets.withColumn("position", col("tag") + col("shift"))


def _propagate_states(
    part_transitions: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Derive each part's entry ``state`` and its conversation's ``last_state`` from ``exits``.

    Recursively composes every ``fan_in`` parts into a parent until each conversation has a single
    part, then propagates the states back down the tree.
    """
    if max_parts == 1:
        root_states = {"state": lit(0), "last_state": col("exits")[0]}
        return part_transitions.withColumns(root_states).select(
            *_PART_KEY, *root_states
        )

    def get_exit_state(state: Column, child: Column) -> Column:
        return child["exits"][state]

    children = col("members")
    exit_states = transform(
        children[0]["exits"],
        lambda _, state: aggregate(children, state, get_exit_state),
    )
    parents = checkpoint(
        part_transitions.groupBy("conversation", _part_index("part", fan_in))
        .agg(_collect_sorted("part", "exits").alias("members"))
        .withColumn("exits", exit_states)
    )
    with_states = parents.join(
        _propagate_states(parents, math.ceil(max_parts / fan_in), fan_in), _PART_KEY
    )
    with_states = with_states.withColumn(
        "states", _prefix_scan(children, col("state"), get_exit_state)
    )
    child_states = transform(
        children,
        lambda child, i: named_struct(part=child["part"], state=col("states")[i]),
    )
    return with_states.select("conversation", inline(child_states), "last_state")


def _prefix_scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by the running result of applying ``step`` to each value."""
    return aggregate(
        values,
        array(initial),
        lambda acc, value: concat(acc, array(step(element_at(acc, -1), value))),
    )
