"""Format conversations as training text with a loss mask and parse them back, using only Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    transform,
    when,
)

from evenkeel.errors import InvalidParameter
from evenkeel.joins import join_on, semi_join_keys, anti_join_keys
from evenkeel.llm.expressions import bind, null_to_empty, index_range
from evenkeel.sources.scratch import materialize

# Opening and closing block markers for the standard roles.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format consisting of `start` followed by one block per run of consecutive turns with the same role.

    `roles` maps each role to its opening and closing markers, and `joiner` separates turns within a block.
    Unlisted roles use the `other` markers, with the role name as the block's first element. Control strings
    in the text are escaped by inserting a backslash after their first character, even if already escaped.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    joiner: str = "[MORE]"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self.control_strings
        reserved_chars = {control[0] for control in controls} | {"\\"}
        has_prefix_conflict = any(
            a.startswith(b)
            for i, a in enumerate(controls)
            for j, b in enumerate(controls)
            if i != j
        )
        if has_prefix_conflict or any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in controls
        ):
            raise InvalidParameter(
                f"control strings must differ, and be unable to overlap one another: {controls}"
            )

    @property
    def markers(self) -> list[tuple[str, str]]:
        return [*self.roles.values(), self.other]

    @property
    def control_strings(self) -> list[str]:
        return [
            self.start,
            self.joiner,
            *(marker for pair in self.markers for marker in pair),
        ]

    @property
    def at_a_lead(self) -> str:
        """Regex lookahead for the first character of any control string, used to skip other characters quickly."""
        return f"(?=[{re.escape(''.join(sorted({control[0] for control in self.control_strings})))}])"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._leads(before_rest=r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._leads(before_rest=r"\\+") + r"\\", "$1")

    def _leads(self, before_rest: str) -> str:
        """Build a regex that captures the first character of a control string."""
        patterns = (
            f"{re.escape(control[0])}(?={before_rest}{re.escape(control[1:])})"
            for control in self.control_strings
        )
        return f"{self.at_a_lead}({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format `turns(conv_id, turn, role, text)` as rows of `conv_id`, `part`, `formatted` and `loss_spans`.

    Most conversations produce a single part, numbered 0. Longer ones are split every `turns_per_part`
    turns to limit memory usage per task. Concatenating the parts gives the unsplit text.

    Each span covers one text of the trained role, with a zero-based `start` within the part and a `length` in
    code points. Null texts and roles are treated as empty. Turns are sorted by `turn` (nulls last), then by role
    and text. Duplicate rows are kept, and a null `conv_id` is treated like any other conversation ID.
    """
    return format_parts(turns, template, turns_per_part).drop(
        "is_split", "previous_role"
    )


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns like `format_conversations`, adding the metadata needed to parse each part independently.

    `is_split` flags conversations with multiple parts, and `previous_role` is the last role in the previous part.
    """
    if turns_per_part < 1:
        raise InvalidParameter(f"turns_per_part must be positive, got {turns_per_part}")
    turn = struct(
        col("turn").isNull(),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_structs = turns.select("conv_id", turn.alias("turn"))
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    unsplit = (
        anti_join_keys(turn_structs, long_conv_ids)
        .groupBy("conv_id")
        .agg(sorted_turns, lit(0).alias("part"))
    )
    adjacent_roles = (
        F.max(name).alias(name) for name in ("previous_role", "next_role")
    )
    split = (
        _assign_parts(semi_join_keys(turn_structs, long_conv_ids), turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns, *adjacent_roles)
    )
    parts = split.withColumn("is_split", lit(True)).unionByName(
        unsplit.withColumn("is_split", lit(False)), allowMissingColumns=True
    )

    def render_blocks(blocks: Column) -> Column:
        def render_block(block: Column, index: Column) -> Column:
            is_continuation = (index == 0) & block.role.eqNullSafe(col("previous_role"))
            is_unfinished = (index == size(blocks) - 1) & block.role.eqNullSafe(
                col("next_role")
            )
            return _block_segments(block, template, is_continuation, is_unfinished)

        return flatten(transform(blocks, render_block))

    start = _make_segment(when(col("part") == 0, template.start).otherwise(""))
    body = bind(bind(col("turns"), _merge_adjacent), render_blocks)
    return parts.withColumn("segments", concat(array(start), body)).select(
        "conv_id",
        "part",
        array_join("segments.text", "").alias("formatted"),
        _loss_spans(col("segments")).alias("loss_spans"),
        "is_split",
        "previous_role",
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    previous_role: Column | None = None,
) -> Column:
    """Parse a formatted conversation or part into the `role` and `text` of each turn, splitting merged turns.

    If a part starts in the middle of a block, that block's turns are assigned `previous_role`.
    """
    closer_pattern = f"{template.at_a_lead}(?:{'|'.join(re.escape(closer) for _, closer in template.markers)})"
    prefix_length = when(
        formatted.startswith(template.start), len(template.start)
    ).otherwise(0)
    blocks = array_remove(
        F.split(substr(formatted, prefix_length + 1), closer_pattern), ""
    )

    def parse_block(block: Column) -> Column:
        def split_block(opener: str) -> Column:
            escaped = F.split(
                substr(block, lit(len(opener) + 1)), re.escape(template.joiner)
            )
            return transform(escaped, lambda text: template.unescape(text))

        def add_role_case(fallback: Column, role: str) -> Column:
            opener = template.roles[role][0]
            return when(
                block.startswith(opener), array_prepend(split_block(opener), role)
            ).otherwise(fallback)

        def build_turns(role_and_texts: Column) -> Column:
            texts = F.slice(role_and_texts, 2, size(role_and_texts))
            return transform(
                texts,
                lambda text: struct(
                    role_and_texts[0].alias("role"), text.alias("text")
                ),
            )

        continued_block = concat(
            array(lit(previous_role).cast("string")), split_block(template.joiner)
        )
        new_block = reduce(
            add_role_case, template.roles, split_block(template.other[0])
        )
        return bind(
            when(block.startswith(template.joiner), continued_block).otherwise(
                new_block
            ),
            build_turns,
        )

    return flatten(transform(blocks, parse_block))


def masked_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans in order, with no separator."""
    texts = transform(
        loss_spans,
        lambda span: template.unescape(
            substring(formatted, span.start + 1, span.length)
        ),
    )
    return array_join(texts, "")


def _rank_turns(turn_structs: DataFrame) -> DataFrame:
    """Add each turn's zero-based `rank` and its conversation's `total`. The window only sees per-partition counts."""
    ordered = turn_structs.repartitionByRange("conv_id", "turn").sortWithinPartitions(
        "conv_id", "turn"
    )
    id_cols = {"slice": spark_partition_id(), "row": monotonically_increasing_id()}
    numbered = materialize(ordered.withColumns(id_cols))
    partition_stats = numbered.groupBy("conv_id", "slice").agg(
        F.max("row").alias("last_row"), F.count("*").alias("size")
    )
    conv_window = Window.partitionBy("conv_id")
    offsets = partition_stats.select(
        "conv_id",
        "slice",
        (F.sum("size").over(conv_window.orderBy("slice")) - 1 - col("last_row")).alias(
            "offset"
        ),
        F.sum("size").over(conv_window).alias("total"),
    )
    joined = join_on(numbered, offsets, ["conv_id", "slice"], "inner", null_safe=True)
    return joined.withColumn("rank", col("row") + col("offset"))


def _assign_parts(turn_structs: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a `part`. Boundary turns also emit a row with their role and no turn for the adjacent part."""
    ranked = _rank_turns(turn_structs)
    rank = col("rank")
    role = col("turn.role")
    part = expr(f"rank DIV {turns_per_part}")
    first_turns = ranked.filter((rank % turns_per_part == 0) & (rank > 0))
    last_turns = ranked.filter(
        ((rank + 1) % turns_per_part == 0) & (rank + 1 < col("total"))
    )
    next_roles = first_turns.select(
        "conv_id", (part - 1).alias("part"), role.alias("next_role")
    )
    previous_roles = last_turns.select(
        "conv_id", (part + 1).alias("part"), role.alias("previous_role")
    )
    roles = next_roles.unionByName(previous_roles, allowMissingColumns=True)
    return ranked.select("conv_id", part.alias("part"), "turn").unionByName(
        roles, allowMissingColumns=True
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of `role` and `texts`. The turns must be sorted."""

    def append_role_change(starts: Column, i: Column) -> Column:
        return when(turns[i].role == get(turns, i - 1).role, starts).otherwise(
            concat(starts, array(i))
        )

    def build_blocks(starts: Column) -> Column:
        def build_block(start: Column, index: Column) -> Column:
            count = coalesce(get(starts, index + 1), size(turns)) - start
            return struct(
                turns[start].role.alias("role"),
                F.slice(turns, start + 1, count).text.alias("texts"),
            )

        return transform(starts, build_block)

    return aggregate(
        index_range(size(turns)),
        array().cast("array<int>"),
        append_role_change,
        build_blocks,
    )


def _make_segment(text: Column, trained: Column | None = None) -> Column:
    return struct(
        text.alias("text"),
        (lit(False) if trained is None else trained).alias("trained"),
    )


def _block_segments(
    block: Column,
    template: ChatTemplate,
    is_continuation: Column,
    is_unfinished: Column,
) -> Column:
    """Render a block as alternating markers and escaped texts, handling blocks that cross part boundaries."""
    opener = concat(
        lit(template.other[0]), template.escape(block.role), lit(template.joiner)
    )
    closer = lit(template.other[1])
    for role, markers in template.roles.items():
        opener = when(block.role == role, markers[0]).otherwise(opener)
        closer = when(block.role == role, markers[1]).otherwise(closer)
    opener, closer = when(is_continuation, template.joiner).otherwise(opener), when(
        is_unfinished, ""
    ).otherwise(closer)

    def render_turn(text: Column, index: Column) -> Column:
        marker = when(index == 0, opener).otherwise(template.joiner)
        return array(
            _make_segment(marker),
            _make_segment(template.escape(text), block.role == template.trained_role),
        )

    return concat(
        flatten(transform(block.texts, render_turn)), array(_make_segment(closer))
    )


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        span = struct(acc.end.alias("start"), length(segment.text).alias("length"))
        spans = when(segment.trained, concat(acc.spans, array(span))).otherwise(
            acc.spans
        )
        return struct(
            (acc.end + length(segment.text)).alias("end"), spans.alias("spans")
        )

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start:int,length:int>>").alias("spans"),
    )
    return aggregate(segments, initial, add_segment, lambda acc: acc.spans)
