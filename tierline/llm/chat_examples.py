"""Turn conversations into training examples, one for each assistant turn.

An example holds all turns up to and including that reply, and only the reply's
text is trained on.  Turns are marked with control strings; the same strings
inside a text are escaped, so that a text can neither end its turn nor start
another, and every example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every "<|", "<\\|", "<\\\\|" and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    """A role on one line without control strings."""
    for found, put in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(found), F.lit(put))
    return role


def _role_in(role: Column) -> Column:
    for put, found in (("%3C", "<"), ("%0A", "\n"), ("%25", "%")):
        role = F.replace(role, F.lit(put), F.lit(found))
    return role


def format_examples(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    target: str = "assistant",
) -> DataFrame:
    """One row per reply: the conversation's key, example, formatted, loss_start, loss_chars.

    ``loss_start`` (from 0) and ``loss_chars`` are the span of ``formatted``, in code
    points, to train on.  Examples are numbered from 0.  Turns after the last reply
    form a last example without a span, so that no turn is lost.  Turns are ordered by
    number, NULL first, equal numbers by role and text; NULL roles and texts count as
    empty.  Rows without a conversation key form one conversation.  Examples repeat their
    context, so their total size grows with the square of a conversation's turns.
    """
    value = lambda name: F.coalesce(F.col(name), F.lit(""))
    ordered = turns.groupBy(F.col(conversation).alias("__key")).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(turn).alias("turn"), value(role).alias("role"), value(text).alias("text")))
        ).alias("turns")
    )
    heads = lambda x: F.concat(F.lit(START), _role_out(x["role"]), F.lit("\n"))
    rendered = ordered.select(
        "__key",
        F.transform(
            "turns",
            lambda x: F.struct(
                (x["role"] == target).alias("reply"), heads(x).alias("head"), escape(x["text"]).alias("body")
            ),
        ).alias("parts"),
    )
    last = F.size("parts") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("parts", i)["reply"] | (i == last))
    cut = rendered.select("__key", "parts", F.posexplode(ends).alias("example", "at"))
    joined = lambda parts: F.array_join(F.transform(parts, lambda x: F.concat(x["head"], x["body"], F.lit(END + "\n"))), "")
    reply = F.get("parts", F.col("at"))
    return (
        cut.withColumn("before", joined(F.slice("parts", F.lit(1), F.col("at"))))
        .select(
            F.col("__key").alias(conversation),
            F.col("example").cast("long").alias("example"),
            F.concat("before", reply["head"], reply["body"], F.lit(END + "\n")).alias("formatted"),
            F.when(reply["reply"], (F.length("before") + F.length(reply["head"])).cast("long")).alias("loss_start"),
            F.when(reply["reply"], F.length(reply["body"]).cast("long")).otherwise(0).alias("loss_chars"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns inside an example, as an array of (role, text)."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1_000_000_000)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - len(END) - 2
        return F.struct(
            _role_in(role).alias("role"),
            unescape(F.substring(part, F.length(role) + 2, size)).alias("text"),
        )

    return F.transform(parts, turn)


def trained_text(examples: DataFrame) -> Column:
    """The text under an example's loss span, unescaped; empty without one."""
    span = F.substring(F.col("formatted"), (F.coalesce("loss_start", F.lit(0)) + 1).cast("int"), F.col("loss_chars").cast("int"))
    return unescape(span)


def digest(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, sizes and SHA-256 digests of its turns and trained text, read back from the examples."""
    last = F.max_by(F.col("formatted"), F.col("example"))
    trained = F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda x: x["trained"]), ""
    )
    whole = (
        examples.withColumn("trained", trained_text(examples))
        .groupBy(conversation)
        .agg(last.alias("last"), trained.alias("trained"), F.sum(F.length("formatted")).alias("formatted_chars"))
        .withColumn("turns", read_turns(F.col("last")))
    )
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return whole.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
