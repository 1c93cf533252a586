"""Format chosen/rejected conversation pairs for preference training, using only Spark SQL.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of each form its
completion, which comes with a loss mask marking the spans to train on.

A conversation is usually one row. Very long ones are split into numbered *parts* so that no task has to hold
the entire conversation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import let, prefix_scan
from starmart.llm.corpus import text_or_empty
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import add_running_totals
from starmart.sources.scratch import materialize

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening + role + after_role + text + closing + separator``. Defaults to ChatML.

    The loss mask covers the text and closing of turns from ``trained_roles``. Null roles become ``default_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    default_role: str = "user"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = F.lit(self.closing + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans of the rendered turns, as code point offsets with exclusive ends."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            span = F.struct(
                (end - len(self.closing) - F.length(turn["text"])).alias("start"),
                end.alias("end"),
            )
            return F.when(turn["role"].isin(list(self.trained_roles)), span)

        suffix_length = len(self.closing + self.separator)
        lengths = F.transform(
            turns,
            lambda turn: F.length(self.header(turn))
            + F.length(turn["text"])
            + suffix_length,
        )
        return F.filter(
            F.zip_with(turns, prefix_scan(lengths, lambda a, b: a + b), build_span),
            lambda span: span.isNotNull(),
        )


def group_conversations(
    turns: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_turns: int = 1000,
) -> DataFrame:
    """Group per-turn rows into rows of ``keys``, ``part`` and ``turns``, an array of ``role`` and ``text`` structs.

    Each part holds up to ``part_turns`` consecutive turns, and parts are numbered from 0. Turns are sorted by
    turn number with nulls last, with ties broken by role and text. Duplicate rows are removed. Null is a valid
    key, and empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    sort_keys = [
        F.isnull(turn_column).alias("unnumbered"),
        F.col(turn_column).alias("number"),
    ]
    content = [F.col(role_column).alias("role"), F.col(text_column).alias("text")]
    keyed_turns = turns.select(
        F.struct(*keys).alias("key"), F.struct(*sort_keys, *content).alias("turn")
    )
    grouped = (
        _assign_parts(keyed_turns, part_turns)
        .groupBy("key", "part")
        .agg(F.collect_set("turn").alias("turns"))
    )
    sorted_turns = F.transform(
        F.sort_array("turns"), lambda turn: turn.dropFields("unnumbered", "number")
    )
    return grouped.select("key.*", "part", sorted_turns.alias("turns"))


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "pair_id",
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
    part_column: str | None = None,
) -> DataFrame:
    """Split each pair of conversations (arrays of ``role`` and ``text``) at the first turn where they differ.

    Returns one row per input row with ``pair_id``, ``prompt_turns``, the rendered ``prompt``, ``chosen`` and
    ``rejected``, the loss masks ``chosen_mask`` and ``rejected_mask`` (``start`` and ``end`` offsets within the
    completion), and ``trainable``, which is true if both masks are non-empty. Concatenating the prompt and a
    completion gives the full conversation.

    Null conversations and null texts are treated as empty, and null turns are dropped. Identical conversations
    have empty completions, so they are not trainable. Text is not escaped, and special tokens in it do not
    affect the masks.

    If ``part_column`` is set, rows with the same id are parts of one pair, as split by ``group_conversations``, and
    the output has a trailing ``part`` column. Concatenating the parts' texts in order gives those of the full pair.
    """

    def normalize_turns(column_name: str) -> Column:
        def fill_nulls(turn: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(template.default_role))
            return F.struct(
                role.alias("role"), text_or_empty(turn["text"]).alias("text")
            )

        return F.coalesce(
            F.transform(
                F.filter(column_name, lambda turn: turn.isNotNull()), fill_nulls
            ),
            F.array().cast(_TURNS_SCHEMA),
        )

    def format_pair(chosen: Column, rejected: Column, prefix_length: Column) -> Column:
        fields = [
            prefix_length.alias("prompt_turns"),
            template.render(F.slice(chosen, 1, prefix_length)).alias("prompt"),
        ]
        for name, turns in (("chosen", chosen), ("rejected", rejected)):
            completion = F.slice(
                turns, prefix_length + 1, F.size(turns) - prefix_length
            )
            fields += [
                template.render(completion).alias(name),
                let(completion, template.mask).alias(f"{name}_mask"),
            ]
        return F.struct(*fields)

    chosen = F.col("chosen")
    rejected = F.col("rejected")
    normalized = pairs.select(
        F.struct(F.col(id_column).alias("pair_id")).alias("key"),
        normalize_turns(chosen_column).alias("chosen"),
        normalize_turns(rejected_column).alias("rejected"),
        (F.col(part_column) if part_column else F.lit(0)).alias("part"),
    )
    normalized = (
        _with_divergent_part(normalized)
        if part_column
        else normalized.withColumn("fork", F.lit(0))
    )
    turn_matches = F.array_append(
        F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        F.array_position(turn_matches, False).cast("int") - 1
    )
    formatted = F.explode(
        F.transform(
            F.array(prefix_length), lambda length: format_pair(chosen, rejected, length)
        )
    )
    is_trainable = (F.size("split.chosen_mask") > 0) & (
        F.size("split.rejected_mask") > 0
    )
    result = normalized.withColumn("split", formatted).select(
        "key.*", "split.*", is_trainable.alias("trainable"), "part"
    )
    return result if part_column else result.drop("part")


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign a ``part`` to each ``key`` and ``turn``. Only long conversations are ranked, using range partitions."""
    first_part = F.lit(0).cast("long")
    oversized_keys = materialize(
        turns.groupBy("key").count().filter(F.col("count") > part_turns)
    )
    if oversized_keys.isEmpty():
        return turns.withColumn("part", first_part)
    single_part_turns, multipart_turns = (
        lookup_join(turns, oversized_keys, ["key"], spread_by="turn", how=how)
        for how in ("anti", "semi")
    )
    ranked = add_running_totals(
        multipart_turns.distinct().withColumn("place", F.lit(1)),
        ["key"],
        ["turn"],
        ["place"],
    )
    parts = ranked.select(
        "key", "turn", F.floor((F.col("place_running") - 1) / part_turns).alias("part")
    )
    return single_part_turns.withColumn("part", first_part).unionByName(parts)


def _with_divergent_part(parts: DataFrame) -> DataFrame:
    """Add ``fork``, the first part where a pair's conversations differ. Null for single-part or identical pairs."""
    multipart_keys = materialize(
        parts.filter(F.col("part") > 0).select("key").distinct()
    )
    if multipart_keys.isEmpty():
        return parts.withColumn("fork", F.lit(None).cast("long"))
    parts = materialize(parts)
    divergent_parts = lookup_join(
        parts, multipart_keys, ["key"], spread_by="part", how="semi"
    ).filter("chosen != rejected")
    first_divergent_parts = materialize(
        divergent_parts.groupBy("key").agg(F.min("part").alias("fork"))
    )
    return lookup_join(parts, first_divergent_parts, ["key"], spread_by="part")
