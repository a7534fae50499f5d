"""Format conversations for training, using a finite-state machine over their roles.

The state machine validates turn order and emits text segments, each with a loss mask flag. Long
conversations are ranked by turn and split into chunks, so no task has to hold a whole conversation.
Each chunk's exit state for every entry state is computed from its roles alone, and a parallel
prefix scan over these mappings gives each chunk's actual entry state. Everything runs in the JVM.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    floor,
    inline,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from claimsift.llm.documents import text_or_empty
from claimsift.llm.plumbing import with_columns_evaluated_once, constant, stored
from claimsift.operators.joins import join_lookup
from claimsift.operators.ranking import RANK_COL, rank_per_group

START_STATE = "start"
# Error state entered when a role speaks out of order. It has no outgoing transitions.
OUT_OF_ORDER_STATE = "out_of_order"

_ESCAPE = "\\"
_TURN_SORT_COLUMNS = ("turn", "role", "text")
_CHUNK_KEY = ("conv_id", "piece")


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the conversation format, the allowed role order and the loss mask.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end``. ``opening``
    precedes the first turn, and ``closing`` follows the last if the conversation ends in one of the
    ``final_states``. ``transitions`` maps a state and a role to the next state, starting from
    ``START_STATE``. In roles and texts, each control token in ``controls`` is escaped as a backslash
    followed by its 1-based index; the backslash itself has index 0.
    """

    opening: str = "<chat>\n"
    turn_start: str = "<turn>"
    role_end: str = "<says>"
    turn_end: str = "</turn>\n"
    closing: str = "</chat>"
    controls: Sequence[str] = ("<chat>", "</chat>", "<turn>", "</turn>", "<says>")
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            START_STATE: {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    final_states: Sequence[str] = ("answered",)
    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        controls_valid = all(
            re.fullmatch(r"[^\d\\][^\\]*", control) for control in self.controls
        )
        if len(self.controls) > 9 or not controls_valid:
            raise ValueError(
                "Use up to nine controls, without backslashes or a leading digit"
            )
        for first, second in product(self.controls, repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (first != second and first in second):
                raise ValueError(f"The controls {first!r} and {second!r} overlap")
        for marker in (self.role_end, self.turn_end):
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"The marker {marker!r} holds no control, so a text could fake it"
                )
        if any(
            START_STATE in next_states.values()
            for next_states in self.transitions.values()
        ):
            raise ValueError(f"No transition may lead back to {START_STATE!r}")

    @property
    def states(self) -> list[str]:
        """All states of the state machine, in sorted order."""
        target_states = (
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        )
        return sorted(
            {START_STATE, OUT_OF_ORDER_STATE, *self.transitions, *target_states}
        )

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        transition_table = constant(
            self.transitions, "map<string, map<string, string>>"
        )
        return coalesce(transition_table[state][role], lit(OUT_OF_ORDER_STATE))

    def escape(self, text: Column) -> Column:
        """Escape all backslashes and control tokens in ``text``."""
        for index, control in enumerate([_ESCAPE, *self.controls]):
            text = replace(text, lit(control), lit(f"{_ESCAPE}{index}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text. This is the exact inverse of ``escape``."""
        for index, control in reversed(list(enumerate([_ESCAPE, *self.controls]))):
            text = replace(text, lit(f"{_ESCAPE}{index}"), lit(control))
        return text


def format_conversation_chunks(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), piece_turns: int = 256
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as ``segments`` (``text``, ``loss``).

    Returns one row per chunk (``piece``) of at most ``piece_turns`` consecutive turns, with the
    ``n_pieces`` and ``status`` of the whole conversation: ``complete``, ``unfinished`` or
    ``out_of_order``. No turns are dropped, regardless of status.

    Null roles and texts become empty strings, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows count as separate turns. Empty
    input gives an empty result, and other columns are ignored.
    """
    if piece_turns < 2:
        raise ValueError("A piece must hold at least two turns")
    normalized_df = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    chunks_df = _pieces(normalized_df, template, piece_turns)

    def append_turn(acc: Column, turn: Column) -> Column:
        return struct(
            template.step(acc.state, turn.role).alias("state"),
            concat(acc.segments, _build_turn_segments(template, acc.state, turn)).alias(
                "segments"
            ),
        )

    empty_segments = constant([], "array<struct<text: string, loss: boolean>>")
    rendered = aggregate(
        "turns", struct("state", empty_segments.alias("segments")), append_turn
    )
    is_complete = col("final_state").isin(*template.final_states)
    is_last_chunk = col("piece") == col("n_pieces") - 1
    closing = when(is_last_chunk & is_complete, template.closing).otherwise("")
    segments = concat(rendered.segments, array(_build_segment(closing, lit(False))))
    return chunks_df.select(
        *_CHUNK_KEY,
        "n_pieces",
        F.filter(segments, lambda segment: segment.text != "").alias("segments"),
        when(is_complete, "complete")
        .when(col("final_state") == OUT_OF_ORDER_STATE, OUT_OF_ORDER_STATE)
        .otherwise("unfinished")
        .alias("status"),
    )


def assemble_conversations(chunks_df: DataFrame) -> DataFrame:
    """Merge chunks into one row per conversation, with all ``segments`` and their joined ``text``.

    Each conversation must fit in a single row; longer ones can only be used in chunked form.
    """
    sorted_chunks = sort_array(collect_list(struct("piece", "segments")))
    multi_chunk_df = chunks_df.filter(col("n_pieces") > 1)
    merged_df = multi_chunk_df.groupBy("conv_id", "status").agg(
        flatten(sorted_chunks.segments).alias("segments")
    )
    single_chunk_df = chunks_df.filter(col("n_pieces") == 1).select(*merged_df.columns)
    return single_chunk_df.union(merged_df).withColumn(
        "text", array_join(col("segments.text"), "")
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""
    body = substr(formatted, lit(len(template.opening) + 1))
    formatted_turns = F.filter(
        split(body, rf"\Q{template.turn_end}\E"),
        lambda part: part.contains(template.role_end),
    )

    def parse(turn: Column) -> Column:
        header = substring_index(turn, template.role_end, 1)
        return struct(
            template.unescape(substr(header, lit(len(template.turn_start) + 1))).alias(
                "role"
            ),
            template.unescape(substring_index(turn, template.role_end, -1)).alias(
                "text"
            ),
        )

    return transform(formatted_turns, parse)


def extract_trainable_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the concatenated, unescaped text of all segments included in the loss."""
    loss_segments = F.filter(segments, lambda segment: segment.loss)
    return template.unescape(array_join(loss_segments.text, ""))


def compute_round_trip_digests(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``assemble_conversations`` output and compute digests to compare with the source."""
    parsed_df = with_columns_evaluated_once(
        conversations_df,
        turns=parse_turns(col("text"), template),
        trained=extract_trainable_text(col("segments"), template),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "status",
    )


def _pieces(turns_df: DataFrame, template: ChatTemplate, chunk_size: int) -> DataFrame:
    """Return each chunk's ``turns``, its entry ``state`` and its conversation's ``final_state``."""
    chunk_counts_df = turns_df.groupBy("conv_id").agg(
        ceil(count("*") / chunk_size).alias("n_pieces")
    )
    multi_chunk_df = stored(chunk_counts_df.filter(col("n_pieces") > 1))
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))).alias("turns")

    def apply_turns(state: Column) -> Column:
        return aggregate("turns.role", state, template.step)

    def build_single_chunks(df: DataFrame) -> DataFrame:
        chunk_columns = {"piece": lit(0).cast("long"), "n_pieces": lit(1).cast("long")}
        state_columns = {
            "state": lit(START_STATE),
            "final_state": apply_turns(lit(START_STATE)),
        }
        return (
            df.groupBy("conv_id")
            .agg(sorted_turns)
            .withColumns(chunk_columns | state_columns)
        )

    (max_chunks,) = multi_chunk_df.select(F.max("n_pieces")).first()
    if not max_chunks:
        return build_single_chunks(turns_df)
    ranked_df = rank_per_group(
        join_lookup(turns_df, multi_chunk_df, ["conv_id"]),
        ["conv_id"],
        _TURN_SORT_COLUMNS,
    )
    chunk_index = floor((col(RANK_COL) - 1) / chunk_size).alias("piece")
    chunks_df = stored(
        ranked_df.groupBy("conv_id", "n_pieces", chunk_index).agg(sorted_turns)
    )
    states = constant(template.states, "array<string>")
    exit_states_df = chunks_df.select(
        *_CHUNK_KEY, transform(states, apply_turns).alias("exits")
    )
    with_states_df = join_lookup(
        chunks_df,
        _compute_entry_states(exit_states_df, states, max_chunks, chunk_size),
        _CHUNK_KEY,
    )
    return build_single_chunks(
        join_lookup(turns_df, multi_chunk_df, ["conv_id"], "left_anti")
    ).unionByName(with_states_df)


def _compute_entry_states(
    chunks_df: DataFrame, states: Column, max_chunks: int, fan_in: int
) -> DataFrame:
    """Compute each chunk's entry ``state`` and ``final_state`` with a parallel prefix scan.

    ``exits`` holds a chunk's exit state for each of ``states``. Groups of ``fan_in`` chunks are
    merged recursively until each conversation is one chunk starting at ``START_STATE``. The states
    are then propagated back down, level by level.
    """

    def get_exit_state(state: Column, exit_states: Column) -> Column:
        return element_at(exit_states, array_position(states, state).cast("int"))

    def apply_chunks(state: Column) -> Column:
        return aggregate("parts.exits", state, get_exit_state)

    def extend_path(path: Column, exit_states: Column) -> Column:
        return array_append(path, get_exit_state(element_at(path, -1), exit_states))

    chunk = struct("piece", "exits").alias("part")
    groups_df = chunks_df.select(
        "conv_id", floor(col("piece") / fan_in).alias("piece"), chunk
    )
    groups_df = groups_df.groupBy(*_CHUNK_KEY).agg(
        sort_array(collect_list("part")).alias("parts")
    )
    if max_chunks <= fan_in:
        groups_df = groups_df.withColumns(
            {"state": lit(START_STATE), "final_state": apply_chunks(lit(START_STATE))}
        )
    else:
        groups_df = stored(groups_df)
        merged_df = groups_df.select(
            *_CHUNK_KEY, transform(states, apply_chunks).alias("exits")
        )
        entry_states_df = _compute_entry_states(
            merged_df, states, math.ceil(max_chunks / fan_in), fan_in
        )
        groups_df = join_lookup(groups_df, entry_states_df, _CHUNK_KEY)

    initial_path = array("state").cast("array<string>")
    paths_df = with_columns_evaluated_once(
        groups_df, path=aggregate("parts.exits", initial_path, extend_path)
    )
    chunk_states = transform(
        "parts.piece",
        lambda chunk_index, i: struct(
            chunk_index.alias("piece"), col("path")[i].alias("state")
        ),
    )
    return paths_df.select("conv_id", "final_state", inline(chunk_states))


def _build_segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _build_turn_segments(template: ChatTemplate, state: Column, turn: Column) -> Column:
    """Build the header, text and end-of-turn segments for one turn."""
    is_trained = turn.role.isin(*template.trained_roles)
    header = concat(
        when(state == START_STATE, template.opening).otherwise(""),
        lit(template.turn_start),
        template.escape(turn.role),
        lit(template.role_end),
    )
    return array(
        _build_segment(header, lit(False)),
        _build_segment(template.escape(turn.text), is_trained),
        _build_segment(
            lit(template.turn_end), is_trained & lit(template.train_on_turn_end)
        ),
    )
