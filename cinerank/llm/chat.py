r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are
context and only its text is trainable.  Turns after the last reply form one more
example in which nothing is trainable, so no turn is lost.

A turn is written as ``<|im_start|>role\ntext<|im_end|>\n``.  Inside texts and roles
every ``<``, backslashes, ``|`` gets one more backslash, so no text can hold a control
string; taking one backslash off restores it.  A line break in a role is ``<|nl|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Training examples (conv_id, example, text, loss_start, loss_chars), one per assistant turn.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``loss_start`` and ``loss_chars`` delimit the trainable text in characters, from 0;
    ``loss_chars`` is null in an example that only keeps the turns after the last reply.
    Turns are taken by number, null first, equal numbers by role and text; repeated rows
    are repeated turns.  A null role or text is empty, and rows without a conv_id are
    one conversation.  An empty table gives no examples.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
        _or_empty(F.col("role")).alias("role"), _or_empty(F.col("text")).alias("text"))))
    written = F.transform("_turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        .alias("head"),
        escape(t["text"]).alias("body")))
    size = F.size("_written")
    replies = F.filter(F.sequence(F.lit(1), size), lambda i: F.element_at("_written", i)["reply"])
    ends = F.array_union(replies, F.array(size))
    upto = F.slice("_written", 1, F.col("example") - 1)
    context = F.array_join(F.transform(upto, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    last = F.element_at("_written", F.col("example"))
    return (turns.groupBy("conv_id").agg(ordered.alias("_turns"))
            .select("conv_id", written.alias("_written"))
            .select("conv_id", "_written", F.explode(ends).alias("example"))
            .select("conv_id", "example", F.concat(context, last["head"]).alias("_before"),
                    last["body"].alias("_body"), last["reply"].alias("_reply"))
            .select("conv_id", "example", F.concat("_before", "_body", F.lit(END)).alias("text"),
                    F.char_length("_before").alias("loss_start"),
                    F.when(F.col("_reply"), F.char_length("_body")).alias("loss_chars")))


def read_back(examples: DataFrame) -> DataFrame:
    """Each conversation as its examples hold it: (conv_id, turns, replies, formatted_chars).

    ``turns`` are structs of role and text, parsed from the longest example;
    ``replies`` are the trainable texts of all examples in order.
    """
    trainable = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    parts = F.split(F.col("_longest"), r"<\|im_start\|>")
    turns = F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1,
                             F.char_length(p) - F.instr(p, "\n") - len(END))).alias("text")))
    return (examples.withColumn("_reply", F.when(F.col("loss_chars").isNotNull(),
                                                 F.struct("example", trainable.alias("text"))))
            .groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("_longest"),
                 F.array_sort(F.collect_list("_reply")).alias("_replies"),
                 F.sum(F.char_length("text")).alias("formatted_chars"))
            .select("conv_id", turns.alias("turns"),
                    F.transform("_replies", lambda r: r["text"]).alias("replies"), "formatted_chars"))


def format_digests(turns: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of every conversation, read back from its examples."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read_back(reply_examples(turns))
            .select("conv_id", "turns", "formatted_chars", F.array_join("replies", "").alias("_loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(told, 256).alias("turns_sha256"),
                    F.char_length("_loss").cast("long").alias("loss_chars"),
                    F.sha2("_loss", 256).alias("loss_sha256"), "formatted_chars"))
