"""Formats conversations as training text, with Spark expressions only.

A conversation becomes one string::

    <|im_start|>user<|im_text|>first question<|im_next|>a second message<|im_end|>
    <|im_start|>assistant<|im_text|>answer<|im_end|>

Adjacent turns of one role share a block, in which ``<|im_next|>`` parts their texts.
Control strings of this and other common templates that occur inside a text or role are
broken up by an escape character, so a text can neither forge a turn nor be read
differently by a tokenizer, and :func:`unescape` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|im_start|>", "<|im_text|>", "<|im_next|>", "<|im_end|>\n"
#: Beginnings of control strings that texts must not contain.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
#: Private-use character: followed by 0 it stands for itself, followed by 1 it is removed.
ESCAPE = "\ue000"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit(ESCAPE), F.lit(f"{ESCAPE}0"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}{ESCAPE}1{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(f"{ESCAPE}1"), F.lit("")), F.lit(f"{ESCAPE}0"), F.lit(ESCAPE))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, pieces)`` per conversation of ``(conv_id, turn, role, text)``.

    Turns are ordered by ``(turn, role, text)``, NULLs first; NULL roles and texts count as
    empty. ``pieces`` is an array of ``(text, loss)`` whose texts join to ``formatted``;
    ``loss`` marks the assistant's words, on which a model is to be trained. Rows without
    ``conv_id`` form one conversation; other columns are ignored.
    """
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"),
                                            F.coalesce("text", empty).alias("text")).alias("row"))
    sorted_rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(row: Column, place: Column) -> Column:
        before = F.get(F.col("rows"), place - 1)["role"]
        opening = F.concat(F.lit(START), escape(row["role"]), F.lit(TEXT))
        mark = (F.when(place == 0, opening).when(before == row["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.array(piece(mark, F.lit(False)), piece(escape(row["text"]), row["role"] == "assistant"))

    pieces = F.concat(F.flatten(F.transform("rows", of_turn)), F.array(piece(F.lit(END), F.lit(False))))
    return (sorted_rows.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces"))


def parse_formatted(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` that a formatted conversation was made of."""

    def quoted(mark: str) -> str:
        return "".join(f"\\{c}" if c in "|" else c for c in mark)

    blocks = F.slice(F.split(formatted, quoted(START)), F.lit(2), F.size(F.split(formatted, quoted(START))) - 1)

    def of_block(block: Column) -> Column:
        body = F.split(F.substring(block, F.lit(1), F.length(block) - len(END)), quoted(TEXT))
        return F.transform(F.split(F.get(body, F.lit(1)), quoted(NEXT)),
                           lambda text: F.struct(unescape(F.get(body, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, of_block))
