"""Chat training texts from every participant's point of view.

A dialogue teaches a model to speak as one participant at a time.  So each
dialogue is rendered once per participant: that one's turns become the
assistant's and are learned from, all others' turns become those of named
users and are masked.

Long dialogues are rendered in parts of consecutive turns, so no task ever
holds a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm.storage import read_corpus

TURNS = 256
#: Speaks from outside the dialogue: shown to everyone, never learned.
NARRATOR = "system"


def escape_marks(text: Column) -> Column:
    """``text`` with one more backslash inside every ``<|`` and ``|>``, so that
    only real turns have marks; taking one away again gives ``text`` back."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    part_turns: int = TURNS,
) -> DataFrame:
    """One row per dialogue, participant and part.

    Returns ``(conv_col, perspective, part, n_turns, rendered, learned)``.
    ``rendered`` holds the part's turns in order, each as
    ``<|assistant|>text<|end|>`` or ``<|user name=...|>text<|end|>``; the
    narrator's as ``<|system|>``.  ``learned`` lists the stretches to learn
    from, as ``(start, end)`` in characters: the participant's texts with
    their end marks.  Marks inside texts and names are escaped
    (:func:`escape_marks`), so nobody can write a turn for someone else.

    A part holds the turns whose numbers share a multiple of ``part_turns``.
    Turns with the same number are ordered by speaker and text; repeated rows
    count once.  A null text is empty, a turn without a speaker belongs to
    user ``unknown``, and turns without a number come first, in a part of
    their own numbered -1, spread by a hash over -1, -2 and so on up to
    ``-part_turns``.  A null dialogue id is one more dialogue.  A dialogue
    that only the narrator speaks in has no participant and gives no row.
    """
    spread = -1 - F.pmod(F.xxhash64(text_col, speaker_col), F.lit(part_turns))
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.coalesce(F.floor(F.col(turn_col) / part_turns), spread).cast("bigint").alias("part"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        ).alias("said"),
    )
    parts = rows.groupBy("conv", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    # Speakers meet their dialogue's parts, not its turns, so a long dialogue stays small.
    speakers = (
        rows.select("conv", F.col("said.speaker").alias("perspective"))
        .where(F.col("perspective") != NARRATOR)
        .distinct()
        .withColumnRenamed("conv", "of")
    )
    each = parts.join(speakers, F.col("conv").eqNullSafe(F.col("of"))).drop("of")
    rendered = each.withColumn(
        "pieces",
        F.transform(
            "said",
            lambda s: F.struct(
                F.when(s.speaker == F.col("perspective"), "<|assistant|>")
                .when(s.speaker == NARRATOR, "<|system|>")
                .otherwise(F.concat(F.lit("<|user name="), escape_marks(s.speaker), F.lit("|>")))
                .alias("head"),
                F.concat(escape_marks(s.text), F.lit("<|end|>")).alias("body"),
                (s.speaker == F.col("perspective")).alias("own"),
            ),
        ),
    )
    # One pass carries the position reached and the stretches found so far.
    learned = F.expr(
        """aggregate(pieces,
            named_struct('at', 0, 'found', cast(array() AS array<struct<start: int, end: int>>)),
            (acc, p) -> named_struct(
                'at', acc.at + length(p.head) + length(p.body),
                'found', IF(p.own, concat(acc.found, array(named_struct(
                    'start', acc.at + length(p.head), 'end', acc.at + length(p.head) + length(p.body)))), acc.found)),
            acc -> acc.found)"""
    )
    return rendered.select(
        F.col("conv").alias(conv_col),
        "perspective",
        "part",
        F.size("said").alias("n_turns"),
        F.expr("array_join(transform(pieces, p -> concat(p.head, p.body)), '')").alias("rendered"),
        learned.alias("learned"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from every participant's point of view."""
    return rotate_perspectives(read_corpus(spark, data_dir, "conversations"))
