"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form
a completion, with a loss mask marking the characters the model is trained on.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import let, running_sum
from feedlake.llm.documents import null_safe, text_or_empty
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordering import with_row_number
from feedlake.storage.scratch import stage

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `start`, role, `after_role`, text, `end`, `after_turn`. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    default_role: str = "user"

    def escaped(self, text: Column) -> Column:
        """Escape markers in `text` with a zero-width space to prevent turn injection."""
        for marker in (self.start, self.end):
            if len(marker) > 1:
                escaped_marker = marker[0] + _ZERO_WIDTH_SPACE + marker[1:]
                text = F.replace(text, F.lit(marker), F.lit(escaped_marker))
        return text

    def rendered(self, turn: Column) -> Column:
        """Render a turn as `header`, `body` (including the end marker) and a `trained` flag."""
        role = F.coalesce(turn["role"], F.lit(self.default_role))
        text = self.escaped(F.coalesce(turn["text"], F.lit("")))
        return F.struct(
            F.concat(
                F.lit(self.start), self.escaped(role), F.lit(self.after_role)
            ).alias("header"),
            F.concat(text, F.lit(self.end)).alias("body"),
            (role == self.trained_role).alias("trained"),
        )

    def texts(self, turns: Column) -> Column:
        """Return the full text of each rendered turn."""
        suffix = F.lit(self.after_turn)
        return F.transform(
            turns, lambda turn: F.concat(turn["header"], turn["body"], suffix)
        )


def collect_turns(turns: DataFrame, max_turns: int = 4096) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into `conv_id`, `part` and a `turns` array.

    Conversations longer than `max_turns` are split into parts numbered from 0, which bounds row
    size without dropping turns. Rows are deduplicated, then sorted by turn number (nulls first),
    role and text. Null IDs form one conversation; other columns are ignored.
    """
    message = F.struct("turn", "role", text_or_empty().alias("text")).alias("message")
    messages = turns.select(null_safe(F.col("conv_id")).alias("conversation"), message)
    oversized = stage(
        messages.groupBy("conversation").count().filter(F.col("count") > max_turns),
        "long",
    )
    with_parts = messages.withColumn("part", F.lit(0).cast("long"))
    if not oversized.isEmpty():
        single_part, multipart = (
            join_lookup(with_parts, oversized, ["conversation"], ["message"], how)
            for how in ("left_anti", "left_semi")
        )
        multipart = with_row_number(
            multipart.distinct(), ["conversation"], ["message"], "place"
        )
        multipart = multipart.withColumn(
            "part", F.expr(f"(place - 1) DIV {max_turns}")
        ).drop("place")
        with_parts = single_part.unionByName(multipart)
    sorted_turns = F.transform(
        F.sort_array(F.collect_set("message")), lambda x: x.dropFields("turn")
    )
    conv_id = F.col("conversation.value").alias("conv_id")
    return with_parts.groupBy(conv_id, "part").agg(sorted_turns.alias("turns"))


def _count_common_turns(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Return the character spans of the trained turns' bodies in the rendered text of `turns`."""

    def get_body_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_turn)
        start = end - F.length(turn["body"])
        return F.when(turn["trained"], F.struct(start.alias("start"), end.alias("end")))

    end_offsets = running_sum(F.transform(template.texts(turns), F.length))
    return F.array_compact(F.zip_with(turns, end_offsets, get_body_span))


def _build_pair_struct(
    build_fields: Callable[[Column, Column], Column],
    template: ChatTemplate,
    has_diverged: Column,
) -> Column:
    """Call `build_fields` on the rendered sides and common prefix length, and inline the result."""

    def render_side(side: str) -> Column:
        return F.coalesce(F.transform(side, template.rendered), F.array()).alias(side)

    def build_row(sides: Column) -> Column:
        prefix_len = F.when(has_diverged, 0).otherwise(
            _count_common_turns(sides["chosen"], sides["rejected"])
        )
        return F.array(let(prefix_len, lambda count: build_fields(sides, count)))

    return F.inline(let(F.struct(*map(render_side, _SIDES)), build_row))


def _format_pairs(
    pairs: DataFrame,
    passthrough_columns: Sequence[str],
    template: ChatTemplate,
    has_diverged: Column,
) -> DataFrame:
    """Format each row. The prompt is empty if the pair `has_diverged` in an earlier part."""

    def build_example(sides: Column, prefix_len: Column) -> Column:
        def concat_turns(turns: Column) -> Column:
            return F.array_join(template.texts(turns), "")

        chosen, rejected = (
            F.slice(sides[side], prefix_len + 1, F.size(sides[side])) for side in _SIDES
        )
        return F.struct(
            prefix_len.alias("prompt_turns"),
            concat_turns(F.slice(sides["chosen"], 1, prefix_len)).alias("prompt"),
            concat_turns(chosen).alias("chosen"),
            concat_turns(rejected).alias("rejected"),
            _mask(chosen, template).alias("chosen_mask"),
            _mask(rejected, template).alias("rejected_mask"),
        )

    is_usable = (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    examples = pairs.select(
        *passthrough_columns, _build_pair_struct(build_example, template, has_diverged)
    )
    return examples.withColumn("usable", is_usable)


def format_preferences(
    pairs: DataFrame, *id_columns: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows whose `chosen` and `rejected` columns are arrays of (`role`, `text`) structs.

    Returns `id_columns`, `prompt_turns`, the `prompt`, `chosen` and `rejected` texts, `chosen_mask`
    and `rejected_mask`. Concatenating the prompt and a completion gives the full conversation.
    Each mask lists the spans of the trained role's texts and end markers as zero-based,
    end-exclusive code point offsets. A pair is `usable` if both masks are non-empty.

    Null conversations and texts are treated as empty, and null roles use the default role.
    Identical conversations go entirely into the prompt and are not usable. Text is never
    truncated. Rows are formatted independently, including duplicates. Other columns are ignored,
    and empty input returns no rows.
    """
    return _format_pairs(pairs, id_columns, template, F.lit(False))


def _find_divergence_points(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Find the first part where each `pair` diverges, and whether the pair is usable."""

    def summarize_segment(sides: Column, prefix_len: Column) -> Column:
        def has_trained_turn(side: str, start: Column) -> Column:
            turns = F.slice(sides[side], start, F.size(sides[side]))
            return F.array_contains(turns["trained"], True)

        return F.struct(
            (sides["chosen"] != sides["rejected"]).alias("differs"),
            *[has_trained_turn(side, F.lit(1)).alias(f"in_{side}") for side in _SIDES],
            *[
                has_trained_turn(side, prefix_len + 1).alias(f"in_rest_of_{side}")
                for side in _SIDES
            ],
        )

    divergence_part = F.min(F.when(F.col("differs"), F.col("part")))

    def has_mask(side: str) -> Column:
        last_trained_part = F.max(F.when(F.col(f"in_{side}"), F.col("part")))
        return F.bool_or(f"in_rest_of_{side}") | F.coalesce(
            last_trained_part > divergence_part, F.lit(False)
        )

    return (
        segments.select(
            "pair",
            "part",
            _build_pair_struct(summarize_segment, template, F.lit(False)),
        )
        .groupBy("pair")
        .agg(
            divergence_part.alias("fork"),
            (has_mask("chosen") & has_mask("rejected")).alias("pair_usable"),
        )
    )


def format_preference_parts(
    parts: DataFrame, *id_columns: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply `format_preferences` to pairs split across rows with equal IDs and a zero-based `part`.

    Both sides must be split at the same turn boundaries, as in `collect_turns`. Each row yields one
    segment of its pair: concatenating the texts in `part` order and summing `prompt_turns`
    reproduces the unsplit pair. Mask offsets are relative to the segment's own completion, while
    `usable` applies to the whole pair. Null IDs are treated like any other value.
    """
    segments = parts.select(F.struct(*id_columns).alias("pair"), "part", *_SIDES)
    multipart_pairs = stage(
        segments.filter("part > 0").select("pair").distinct(), "long-pairs"
    )
    if multipart_pairs.isEmpty():
        return format_preferences(parts, *id_columns, "part", template=template)
    multipart_segments = join_lookup(
        segments, multipart_pairs, ["pair"], ["part"], "left_semi"
    )
    divergence_points = stage(
        _find_divergence_points(multipart_segments, template), "forks"
    )
    joined = join_lookup(segments, divergence_points, ["pair"], ["part"], "left")
    has_diverged = F.col("part") > F.col("fork")
    examples = _format_pairs(
        joined, ["pair", "pair_usable", "part"], template, has_diverged
    )
    examples = examples.withColumn("usable", F.coalesce("pair_usable", "usable"))
    return examples.select("pair.*", *examples.columns[2:])
