"""Repair conversation role sequences at minimum cost and render the conversations for training.

Each conversation is aggregated into one row with a single shuffle. Very long conversations are instead split into
*parts*, each summarised as a matrix of minimum costs between automaton states. The shortest path through these
matrices determines the boundary states, so parts can be repaired independently while the total cost stays minimal.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.llm.columns import with_row_udf
from tillhouse.llm.turns import (
    ASSISTANT,
    END,
    ROLES,
    START,
    STATES,
    RepairCosts,
    min_cost_path,
    min_plus_product,
    role_of,
)
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.numbering import add_exclusive_prefix_sum
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet

_SUMMARY_SCHEMA = "summary array<double>"
_RENDERED_SCHEMA = """text string, assistant_spans array<struct<start: bigint, end: bigint>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, cost bigint"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message prefix, message suffix and the separator between merged turns. Defaults to ChatML.

    `markers` are the special tokens reserved for the template.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def quoted(self, text: str) -> str:
        """Escape special tokens in `text` with a space after their first character, to prevent message injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def _render(
    turns: list[dict], first: int, last: int, costs: RepairCosts, template: ChatTemplate
) -> tuple:
    """Repair and render the turns between states `first` and `last`. A message is closed when the next one opens."""
    roles = [role_of(turn["role"]) for turn in turns]
    cost_matrices = costs.steps(roles, last == END)
    path = min_cost_path(cost_matrices, first, last)
    moves = [costs.moves[state][target] for state, target in pairwise(path)]

    def render_transition(state: int, target: int) -> str:
        opening = template.opening.format(role=ROLES[target]) if target in ROLES else ""
        return template.closing * (state in ROLES) + opening

    fragments, spans, offset = [], [], 0
    for (state, target), move, turn in zip(
        pairwise(path), moves, [*turns, {"text": ""}]
    ):
        delimiters = (
            render_transition(*pair)
            for pair in pairwise([state, *move.inserted, target])
        )
        markup = template.joint if move.is_merge else "".join(delimiters)
        content = template.quoted(turn["text"] or "")
        fragments += markup, content
        offset += len(markup) + len(content)
        if target == ASSISTANT and content:
            spans.append((offset - len(content), offset))

    num_merged = sum(move.is_merge for move in moves)
    num_inserted = sum(len(move.inserted) for move in moves)
    num_relabelled = sum(role != ROLES[state] for role, state in zip(roles, path[1:]))
    total_cost = sum(
        matrix[pair] for matrix, pair in zip(cost_matrices, pairwise(path))
    )
    return (
        "".join(fragments),
        spans,
        len(turns),
        num_merged,
        num_relabelled,
        num_inserted,
        int(total_cost),
    )


def _to_cost_matrices(summaries: list[list[float]]) -> np.ndarray:
    return np.reshape(summaries, (-1, len(STATES), len(STATES)))


def _resolve_boundary_states(
    parts: DataFrame, max_part: int, fan_in: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute each part's `first` and `last` state by recursively combining `summary` matrices, `fan_in` at a time."""
    if max_part == 0:
        return parts.select(
            "conv", "part", lit(START).alias("first"), lit(END).alias("last")
        )
    sorted_summaries = sort_array(collect_list(struct("part", "summary")))[
        "summary"
    ].alias("summaries")
    groups = (
        parts.groupBy("conv", expr(f"part DIV {fan_in} AS run"))
        .agg(sorted_summaries)
        .withColumnRenamed("run", "part")
    )
    groups = scratch.table(
        with_row_udf(
            groups,
            ["summaries"],
            _SUMMARY_SCHEMA,
            lambda summaries: (min_plus_product(_to_cost_matrices(summaries)).ravel(),),
        )
    )
    paths = with_row_udf(
        groups.join(
            _resolve_boundary_states(groups, max_part // fan_in, fan_in, scratch),
            ["conv", "part"],
        ),
        ["summaries", "first", "last"],
        "borders array<struct<first: int, last: int>>",
        lambda summaries, first, last: (
            list(pairwise(min_cost_path(_to_cost_matrices(summaries), first, last))),
        ),
    )
    boundaries = paths.select("conv", "part", posexplode("borders"))
    return boundaries.selectExpr("conv", f"part * {fan_in} + pos AS part", "col.*")


def _split_conversations(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, each with its `turns` and its `first` and `last` state."""
    numbered = add_exclusive_prefix_sum(
        turns.distinct().withColumn("one", lit(1)), ["turn"], "one", "place", ["conv"]
    )
    parts = numbered.groupBy("conv", expr(f"place DIV {part_turns} AS part"))
    parts = checkpoint_to_parquet(
        parts.agg(sort_array(collect_list("turn")).alias("turns"))
    )
    (max_part,) = parts.agg(F.max("part")).first()
    summaries = with_row_udf(
        join_aggregate(
            parts, parts.groupBy("conv").agg(F.max("part").alias("final")), ["conv"]
        ).selectExpr("conv", "part", "turns.role AS labels", "part = final AS is_last"),
        ["labels", "is_last"],
        _SUMMARY_SCHEMA,
        lambda labels, is_last: (
            min_plus_product(costs.steps(map(role_of, labels), is_last)).ravel(),
        ),
    )
    with ScratchSpace(turns.sparkSession) as scratch:
        return parts.join(
            checkpoint_to_parquet(
                _resolve_boundary_states(summaries, max_part, part_turns, scratch)
            ),
            ["conv", "part"],
        )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render `conversations` (`conv_id`, `turn`, `role`, `text`); other columns are ignored.

    Returns `conv_id`, `part`, the rendered `text`, its `assistant_spans` (code point offsets, for a loss mask),
    `n_turns`, `n_merged`, `n_relabelled`, `n_inserted` and `cost`. A conversation of up to `part_turns` turns yields
    only part 0; for a longer one, concatenate its parts in order. No text is dropped, but the template's special
    tokens are escaped with a space.

    Rows are deduplicated on all four columns. Turns are sorted by number (nulls last), then by role and text. Null or
    unknown roles are always relabelled, and null text is treated as empty. Rows with a null `conv_id` form a single
    conversation. Empty input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("a part holds at least two turns")
    utf8_cols = (make_valid_utf8(name).alias(name) for name in ("role", "text"))
    turn_struct = struct(
        isnull("turn").alias("has_no_number"), col("turn").alias("turn"), *utf8_cols
    )
    # Wrap the id in a struct so that null ids match in joins.
    turns = conversations.select(
        struct("conv_id").alias("conv"), turn_struct.alias("turn")
    )
    long_conv_ids = checkpoint_to_parquet(
        turns.groupBy("conv").count().filter(col("count") > part_turns).select("conv")
    )

    # A null-safe join partitions on derived keys that later aggregations can't reuse, so skewed partitions can be split.
    short_conv_turns, long_conv_turns = (
        join_aggregate(turns, long_conv_ids, ["conv"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    parts = short_conv_turns.groupBy("conv").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    parts = parts.withColumns(
        {"part": lit(0).cast("bigint"), "first": lit(START), "last": lit(END)}
    )
    if not long_conv_ids.isEmpty():
        parts = parts.unionByName(
            _split_conversations(long_conv_turns, costs, part_turns)
        )
    render = partial(_render, costs=costs, template=template)
    rendered = with_row_udf(parts, ["turns", "first", "last"], _RENDERED_SCHEMA, render)
    return rendered.select(
        "conv.conv_id", "part", *rendered.columns[len(parts.columns) :]
    )
