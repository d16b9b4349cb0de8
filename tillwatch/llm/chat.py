"""Convert a multi-speaker conversation into one training example per speaker, using only DataFrame operations.

In each example the target speaker takes the assistant role and everyone else is a named user. The loss mask covers the
content and end marker of each of the target speaker's turns::

    <|im_start|>user name=ben
    Lunch?<|im_end|>
    <|im_start|>assistant
    Gladly.<|im_end|>
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    inline,
    lag,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwatch.llm.arrays import prefix_scan, bind
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.slices import Slices
from tillwatch.workspace import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatPerspectiveFormatter:
    """Chat formatter with configurable turn markers, system speaker and splitting of long conversations."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    system_speaker: str = "system"
    max_turns: int = 512
    lead_in_turns: int = 8

    def render(self, turns: DataFrame, speaker: str = "speaker") -> DataFrame:
        """Render one example per ``perspective`` from ``conv_id``, ``turn``, ``text`` and the ``speaker`` column.

        ``loss_spans`` are the ranges of the example's ``text`` to train on, as zero-based, end-exclusive code point
        offsets. Conversations longer than ``max_turns`` are split into parts, which bounds task size without dropping
        turns. Each ``part`` is rendered once per speaker in it, or once with a null perspective if it has no named
        speaker. Later parts start with all earlier system turns and the preceding ``lead_in_turns`` as context, which
        is excluded from the loss and from ``n_turns``. Long texts are not truncated.

        System turns keep the system role, and a null speaker becomes a user named ``unknown``. Neither gets a
        perspective, so an unsplit conversation with no other speaker produces no example. Null text is treated as
        empty, null ids form one conversation, and null turn numbers sort first. Ties on turn number are broken by a
        content hash, and duplicate rows are dropped. Markers inside a text are escaped with a space so that they cannot
        start a turn. Other columns are ignored, and empty input produces empty output.
        """
        new_messages = F.filter("messages", lambda message: ~message["carried"])
        speakers = array_distinct(array_compact(new_messages["speaker"]))
        perspectives = (
            self._parts(turns, speaker)
            .withColumn(
                "perspective",
                explode_outer(array_remove(speakers, self.system_speaker)),
            )
            .filter(col("perspective").isNotNull() | (col("last_part") > 0))
        )
        example = bind(transform("messages", self._rendered), _assemble_turns)
        trained_chars = aggregate(
            "loss_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        examples = perspectives.select(
            "conv_id",
            "part",
            "perspective",
            size(new_messages).alias("n_turns"),
            inline(array(example)),
        )
        return examples.withColumn("trained_chars", trained_chars)

    def _parts(self, turns: DataFrame, speaker: str) -> DataFrame:
        """Collect the ordered ``messages`` of each part. Takes a single shuffle unless a conversation is a hot key."""
        name = col(speaker).cast("string")
        text = coalesce("text", lit(""))
        df = turns.select("conv_id", "turn", name.alias("speaker"), text.alias("text"))
        df = df.withColumn("tie", xxhash64(*df.columns))
        slices = Slices.plan(df, ["conv_id"], ["turn", "tie"])
        is_duplicate = lag("tie").over(slices.window).eqNullSafe(col("tie"))
        flagged = slices.look_back(
            df,
            [(lit(True), 1)],
            lambda padded: padded.withColumn("is_repeat", is_duplicate),
        )
        numbered = slices.running(
            flagged.filter(~col("is_repeat")).withColumn("number", lit(1)),
            {"number": F.sum},
        )
        base_part = self._part(col("number"))
        overlap_part = self._part(col("number") + self.lead_in_turns)
        is_system = col("speaker") == self.system_speaker
        end_part = when(is_system, col("last_part")).otherwise(
            least(overlap_part, col("last_part"))
        )
        message = struct(
            "number", "speaker", "text", (col("part") > base_part).alias("carried")
        )
        return (
            self._with_last_part(numbered, df, slices)
            .withColumn("part", explode(sequence(base_part, end_part)))
            .groupBy("conv_id", "part", "last_part")
            .agg(sort_array(collect_list(message)).alias("messages"))
        )

    def _part(self, turn_number: Column) -> Column:
        return floor((turn_number - 1) / self.max_turns)

    def _with_last_part(
        self, numbered: DataFrame, turns: DataFrame, slices: Slices
    ) -> DataFrame:
        """Add ``last_part``. Under skew, aggregate and join, as a window would put a hot conversation in one task."""
        if not slices.any_hot:
            return numbered.withColumn(
                "last_part",
                self._part(F.max("number").over(Window.partitionBy("conv_id"))),
            )
        join_key = struct("conv_id").alias("conversation")
        last_part = self._part(count("*")).alias("last_part")
        last_parts = (
            turns.select("conv_id", "turn", "tie")
            .distinct()
            .groupBy(join_key)
            .agg(last_part)
        )
        multipart_df = materialize(
            last_parts.filter(col("last_part") > 0), "split-conversations"
        )
        return lookup_join(
            numbered.select("*", join_key), multipart_df, "conversation"
        ).fillna({"last_part": 0})

    def _rendered(self, message: Column) -> Column:
        is_assistant = message["speaker"] == col("perspective")
        name = regexp_replace(
            coalesce(message["speaker"], lit(UNKNOWN_SPEAKER)),
            r"[^\p{L}\p{M}\p{N}_.-]",
            "_",
        )
        role = (
            when(is_assistant, "assistant")
            .when(message["speaker"] == self.system_speaker, "system")
            .otherwise(concat(lit("user name="), name))
        )
        content = message["text"]
        for marker in (self.turn_start, self.turn_end):
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return struct(
            concat(lit(self.turn_start), role, lit("\n")).alias("header"),
            concat(content, lit(self.turn_end)).alias("body"),
            (is_assistant & ~message["carried"]).alias("trained"),
        )


def _assemble_turns(rendered: Column) -> Column:
    """Concatenate the turns, each followed by a newline, and compute the loss spans of the trained turns' bodies."""
    lines = transform(
        rendered, lambda turn: concat(turn["header"], turn["body"], lit("\n"))
    )
    line_ends = prefix_scan(transform(lines, lambda line: length(line)), operator.add)

    def get_loss_span(turn: Column, line_end: Column) -> Column:
        end = line_end - 1
        return when(
            turn["trained"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    spans = array_compact(zip_with(rendered, line_ends, get_loss_span))
    return struct(array_join(lines, "").alias("text"), spans.alias("loss_spans"))
