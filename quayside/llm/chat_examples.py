"""Chat conversations as training examples, one for each reply.

Every reply becomes an example of its own: all turns before it as context, then the
reply, which alone is to be learned. A conversation with three replies gives three
examples. If turns follow the last reply, or there is none, one more example holds the
whole conversation with nothing to learn, so that the output can be turned back into the
input. Leave out rows with ``reply_chars = 0`` for training.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Control strings inside texts and roles would end a turn or start another one, so each gets
a backslash after its first character, and one that has backslashes there gets one more.
That can be undone exactly. The control strings of other common templates are treated alike.

Turns are ordered by turn number, nulls first, then by role and text; repeated rows are
repeated turns. Null texts and roles count as empty. A row without a conversation id is a
conversation of its own (equal ones together). Empty texts are examples with nothing to
learn, an empty table gives an empty result, and further columns are ignored. A conversation is gathered in one
row, and the examples of one with n turns hold about n * n / 2 turns of text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of chat models commonly read as control tokens.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_REST}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_REST}))", "$1")


def _header(role: Column) -> Column:
    """The role in one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(header: Column) -> Column:
    return F.replace(F.replace(unescape(header), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Examples of conversations given as rows (conv_id, turn, role, text).

    Columns: ``conv_id``; ``lone``, which tells apart rows without an id and is null for all
    others; ``n_turns`` in the example; ``whole``, true if that is the entire conversation; ``text``;
    ``reply_start`` and ``reply_chars``, the characters of ``text`` to learn.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    lone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", role, text))
    body = escape(text)
    written = F.concat(F.lit(START), _header(role), F.lit("\n"), body, F.lit(END + "\n"))
    rows = turns.select("conv_id", lone.alias("lone"), F.struct(
        "turn", role.alias("role"), written.alias("written"), F.length(body).alias("chars")).alias("row"))
    whole = rows.groupBy("conv_id", "lone").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    ends = F.filter(F.sequence(F.lit(1), F.size("rows")),
                    lambda k: (k == F.size("rows")) | (F.get(F.col("rows.role"), k - 1) == reply_role))
    example = whole.select("conv_id", "lone", "rows", F.explode(ends).alias("n_turns"))
    last = F.get("rows", F.col("n_turns") - 1)
    return example.select(
        "conv_id", "lone", "n_turns", (F.col("n_turns") == F.size("rows")).alias("whole"),
        F.array_join(F.slice(F.col("rows.written"), F.lit(1), F.col("n_turns")), "").alias("text"),
        F.when(last["role"] == reply_role, last["chars"]).otherwise(0).alias("reply_chars"),
    ).select("conv_id", "lone", "n_turns", "whole", "text",
             (F.length("text") - len(END) - 1 - F.col("reply_chars")).alias("reply_start"), "reply_chars")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of an example's text."""
    parts = F.slice(F.split(text, re.escape(START), -1), F.lit(2), F.size(F.split(text, re.escape(START), -1)))

    def turn(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(header) + 2, F.length(part) - F.length(header) - 2 - len(END))
        return F.struct(_role(header).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def reply_text(text: Column, start: Column, chars: Column) -> Column:
    """What an example has to learn, as it was in the conversation."""
    return unescape(F.substring(text, start + 1, chars))


def example_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and replies as read back from its examples, to compare with the source."""
    said = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = reply_examples(turns).select(
        "conv_id", "lone", F.length("text").alias("chars"),
        F.when(F.col("whole"), F.struct(F.col("n_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("digest"))).alias("turns"),
        F.struct("n_turns", reply_text(F.col("text"), F.col("reply_start"), F.col("reply_chars")).alias("text")).alias("reply"))
    joined = read.groupBy("conv_id", "lone").agg(
        F.max("turns").alias("turns"), F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("learned"),
        F.sum("chars").alias("formatted_chars"))
    return joined.select("conv_id", "turns.n_turns", F.col("turns.digest").alias("turns_sha256"),
                         F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
