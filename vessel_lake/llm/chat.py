"""Chat training examples: one per assistant turn, with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Where a control string of a common chat template begins; a backslash goes after its first character.
_CONTROL = r"([<\[])(?=\|[A-Za-z_]+\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Text with its control strings broken up, so that only the template can write one."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _render(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit("\n"), escape(turn["text"]), F.lit(END))


def training_examples(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Explode every assistant turn into an example of its own.

    Returns ``key``, ``example`` (from 1), ``prompt`` (all turns before, and the assistant's header)
    and ``completion`` (the reply and its end mark). Only the reply is trainable: ``loss_start`` is its
    first character in prompt and completion together, ``loss_length`` its length. Turns after the last
    reply, or of a conversation without one, make a last example with no completion and nothing to
    train on, so no turn is lost.

    Turns stand in order of ``turn``, nulls first; rows with the same turn are ordered by role and
    text, and repeated rows are all kept. A null role or text counts as empty, and rows with a null
    key are one conversation. A conversation must fit in a row, as its examples hold it whole.
    """
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    whole = conversations.groupBy(F.col(key).alias("id")).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    count = F.size("turns")
    replies = F.filter(F.sequence(F.lit(1), count), lambda i: F.element_at("turns", i)["role"] == "assistant")
    rest = F.coalesce(F.element_at("turns", -1)["role"] != "assistant", F.lit(True))
    targets = F.concat(replies, F.when(rest, F.array(count + 1)).otherwise(F.array().cast("array<int>")))
    rendered = whole.select("id", "turns", F.transform("turns", _render).alias("lines"), targets.alias("targets"))
    each = rendered.select("id", "turns", "lines", F.posexplode("targets").alias("at", "target"))
    reply = F.when(F.col("target") <= count, escape(F.get("turns", F.col("target") - 1)["text"]))
    header = F.when(F.col("target") <= count, F.lit(f"{START}assistant\n")).otherwise(F.lit(""))
    context = F.array_join(F.slice("lines", F.lit(1), F.col("target") - 1), "")
    made = each.select("id", "at", F.concat(context, header).alias("prompt"), reply.alias("reply"))
    return made.select(
        F.col("id").alias(key),
        (F.col("at") + 1).alias("example"),
        "prompt",
        F.concat(F.coalesce("reply", F.lit("")), F.when(F.col("reply").isNull(), "").otherwise(END)).alias("completion"),
        F.length("prompt").alias("loss_start"),
        F.coalesce(F.length("reply"), F.lit(0)).alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text."""
    lines = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda line: line != "")
    return F.transform(
        lines,
        lambda line: F.struct(
            unescape(F.regexp_extract(line, r"(?s)^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
            unescape(F.regexp_replace(line, r"(?s)^<\|im_start\|>[^\n]*\n", "")).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text.

    The last example holds every turn. The trainable text is the part under each example's loss
    mask, unescaped and joined in order.
    """
    whole = F.concat("prompt", "completion")
    masked = unescape(F.substring(whole, F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(F.col(key).alias("id"), "example", whole.alias("whole"), masked.alias("masked"))
    grouped = read.groupBy("id").agg(
        F.max(F.struct("example", "whole"))["whole"].alias("last"),
        F.array_sort(F.collect_list(F.struct("example", "masked"))).alias("parts"),
        F.sum(F.length("whole")).alias("formatted_chars"),
    )
    turns = grouped.withColumn("turns", read_turns(F.col("last"))).withColumn(
        "loss", F.array_join(F.transform("parts", lambda p: p["masked"]), "")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        F.col("id").alias(key),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
