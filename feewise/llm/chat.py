"""Chat training examples: one for each assistant reply, with all turns before it as context.

A conversation of four turns, user - assistant - user - assistant, gives two examples. The
first trains the first reply on the first question, the second trains the second reply on
everything before it. Only the reply itself lies under the loss.

Every turn is written as ``<|turn|>role<|text|>text<|end|>``. So that a text can't pose as
markup, a backslash goes between ``<`` and ``|`` wherever a text has them together; reading
takes exactly that backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.llm.expressions import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as markup; :func:`unescaped` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Training examples of conversations given as rows (conv_id, turn, role, text).

    Returns ``conv_id``, ``n_turns`` (turns in the example), ``text`` and the reply's place in
    it as ``loss_start`` and ``loss_end`` (code points, end exclusive). A conversation that
    ends without a reply gives one more example that holds all of it and has an empty loss,
    so no turn is lost; drop rows with ``loss_start = loss_end`` to train on replies alone.

    Turns are ordered by number; equal numbers go by role and text, and repeated rows stay.
    Null roles and texts count as empty, a null number comes first, other columns are
    ignored. The text of a conversation's examples grows with the square of its turns,
    and one conversation has to fit into a task.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def example(pieces: Column, rows: Column, last: Column) -> Column:
        """The conversation up to the turn at ``last``, which is trained if it is a reply."""
        text = F.array_join(F.slice(pieces, F.lit(1), last + 1), "")
        row = F.get(rows, last)
        end = (F.length(text) - len(END)).cast("bigint")
        size = F.when(row["role"] == "assistant", F.length(escaped(row["text"]))).otherwise(0)
        return F.struct((last + 1).cast("bigint").alias("n_turns"), text.alias("text"),
                        (end - size).alias("loss_start"), end.alias("loss_end"))

    def examples(rows: Column) -> Column:
        pieces = F.transform(rows, lambda r: F.concat(
            F.lit(TURN), escaped(r["role"]), F.lit(TEXT), escaped(r["text"]), F.lit(END)))
        ends = F.filter(F.sequence(F.lit(0), F.size(rows) - 1),
                        lambda i: (F.get(rows, i)["role"] == "assistant") | (i == F.size(rows) - 1))
        return let(pieces, lambda p: F.transform(ends, lambda i: example(p, rows, i)))

    return grouped.select("conv_id", F.explode(let(F.col("rows"), examples)).alias("e")).select("conv_id", "e.*")


def read_examples(examples: DataFrame) -> DataFrame:
    """What the formatted examples say, one row for each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for
    every turn of the longest example), ``loss_chars`` and ``loss_sha256`` (of all replies
    under the loss, in order), and ``formatted_chars`` over all examples.
    """
    loss = unescaped(F.substring("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("text"),
        F.sort_array(F.collect_list(F.struct("n_turns", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text")).cast("bigint").alias("formatted_chars"))
    quoted = {mark: mark.replace("|", r"\|") for mark in (TURN, TEXT, END)}
    turns = F.transform(
        F.slice(F.split("text", quoted[TURN], -1), 2, F.size(F.split("text", quoted[TURN], -1))),
        lambda t: F.concat(unescaped(F.get(F.split(t, quoted[TEXT], -1), F.lit(0))), F.lit("\n"), unescaped(
            F.regexp_replace(F.get(F.split(t, quoted[TEXT], -1), F.lit(1)), quoted[END], "")), F.lit("\n")))
    return read.select("conv_id", turns.alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars").select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
