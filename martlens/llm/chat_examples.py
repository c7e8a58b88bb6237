"""Training examples from conversations: one per assistant turn.

Each assistant turn becomes an example of its own. All turns before it are
the context, and only its reply is trainable, so every reply is learned once
and with exactly the history it answered. A conversation that ends with
another role gets a last example without a trainable part, so that no turn is
lost from the output.

Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Control strings inside a text get a backslash after their
first character, or one more where the text has some already, and reading
back removes one: any text survives and none can pose as markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of this template and of others that training tools know, after their first character.
CONTROL_RESTS = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_RESTS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL_RESTS})", "$1$2$3")


def prefix_target_examples(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per example: the conversation, ``last_turn`` (from 1), ``example`` text, ``loss_start`` and ``loss_end``.

    The trainable part is the code points from ``loss_start`` up to
    ``loss_end``; both are 0 if there is none. Null roles and texts count as
    empty. Turns go by number, null first; rows that share one stay in order
    of role and text, repeated rows included. An empty table gives no rows.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn_struct = F.struct(F.col(turn).alias("turn"), blank(role).alias("role"), blank(text).alias("text"))
    conversations = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    piece = lambda t: F.concat(F.lit(TURN_START), escaped(t["role"]), F.lit("\n"), escaped(t["text"]), F.lit(TURN_END))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == last))
    target = F.element_at("turns", F.col("last_turn"))
    loss_end = F.when(target["role"] == "assistant", F.length("example") - len(TURN_END)).otherwise(0)
    return (
        conversations.withColumn("pieces", F.transform("turns", piece))
        .withColumn("last_turn", F.explode(ends))
        .withColumn("example", F.array_join(F.slice("pieces", F.lit(1), F.col("last_turn")), ""))
        .withColumn("loss_end", loss_end)
        .withColumn("loss_start", F.when(F.col("loss_end") > 0, F.col("loss_end") - F.length(escaped(target["text"]))).otherwise(0))
        .select(F.col("conversation").alias(conversation), "last_turn", "example", "loss_start", "loss_end")
    )


def read_turns(example: str | Column) -> Column:
    """The (role, text) turns of a formatted example."""
    pieces = F.split(example, TURN_START.replace("|", r"\|"))
    end = len(TURN_END)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - end)
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Returns the conversation, ``n_turns``, ``turns_sha256`` over role and text
    of every turn, each followed by a line break, ``loss_chars`` and
    ``loss_sha256`` over the trainable texts in order, and
    ``formatted_chars``, the length of all examples. Comparing them with the
    same digests of the input proves that nothing was lost or trained twice.
    """
    reply = unescaped(F.substr("example", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    by_example = examples.select(
        conversation, "last_turn", reply.alias("reply"), F.length("example").alias("chars"), "example"
    )
    merged = by_example.groupBy(conversation).agg(
        F.max_by("example", "last_turn").alias("whole"),
        F.sort_array(F.collect_list(F.struct("last_turn", "reply"))).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        merged.withColumn("turns", read_turns("whole"))
        .withColumn("loss", F.array_join(F.transform("replies", lambda r: r["reply"]), ""))
        .select(
            conversation,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
