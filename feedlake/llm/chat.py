"""Chat conversations as training text with a loss mask, in Spark expressions only.

A conversation's turns are sorted, adjacent turns of one role are merged into a
block, and every block is written as

    <|im_start|>role<|im_sep|>text<|im_next|>text...<|im_end|>

where ``<|im_next|>`` stands between merged turns.  The loss mask is one flag
per segment of the text: set for what the assistant says, not for the marks.
A control string inside a role or text, of this template or another common one,
is escaped by a backslash after its first character (one more, if it has some),
so marks are unambiguous and ``unescape`` restores every text exactly.

Null roles and texts count as empty, a null turn sorts first, and rows that tie
on the turn are ordered by role and text.  Repeated rows are turns of their own.
A conversation is one output row, so its turns meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
# Control strings of chat templates, after their first character.
_REST = r"\|im_start\|>|\|im_sep\|>|\|im_next\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_REST})", "$1$2")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """conv_id, formatted, segments (text, loss) from rows of conv_id, turn, role, text.

    The segments' texts in a row are the formatted text.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Places at which another role than before speaks, and the end.
    size = F.size("turns")
    starts = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"]),
    )
    placed = grouped.withColumn("starts", F.concat(starts, F.array(size)))
    blocks = F.transform(
        F.slice("starts", 1, F.size("starts") - 1),
        lambda start, i: F.struct(
            F.get("turns", start)["role"].alias("role"),
            F.slice("turns", start + 1, F.get("starts", i + 1) - start)["text"].alias("texts"),
        ),
    )

    def segments(block: Column) -> Column:
        no, loss = F.lit(False), block["role"] == learned_role
        said = F.transform(
            block["texts"],
            lambda text, i: F.array(_segment(F.when(i > 0, F.lit(NEXT)).otherwise(""), no), _segment(escape(text), loss)),
        )
        opening = F.concat(F.lit(START), escape(block["role"]), F.lit(SEPARATOR))
        return F.concat(F.array(_segment(opening, no)), F.flatten(said), F.array(_segment(F.lit(END), no)))

    marked = placed.select("conv_id", blocks.alias("blocks")).select(
        "conv_id", F.flatten(F.transform("blocks", segments)).alias("segments")
    )
    return marked.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of, as an array."""
    blocks = F.split(formatted, _literal(END))
    parsed = F.transform(
        F.slice(blocks, 1, F.size(blocks) - 1),
        lambda block: F.split(F.substr(block, F.lit(len(START) + 1)), _literal(SEPARATOR)),
    )
    return F.flatten(F.transform(
        parsed,
        lambda part: F.transform(
            F.split(part[1], _literal(NEXT)),
            lambda text: F.struct(unescape(part[0]).alias("role"), unescape(text).alias("text")),
        ),
    ))


def _literal(mark: str) -> str:
    return mark.replace("|", r"\|")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: counts and SHA-256 digests of what can be read back.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256
    the unescaped text under the loss mask.
    """
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", F.array_join(learned, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
