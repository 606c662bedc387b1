"""Writes conversations as chat texts for training, with a mark on what a model is to learn.

A message starts with ``### role: ``, and each of its turns ends with ``</turn>``. Neighbouring turns of one role share a
message. A text can't imitate these marks: a backslash goes into the middle of each one that it holds, and its own
backslashes are doubled, so that the text can be read back as it was. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TURN_END = "### ", "</turn>"
#: What stands for a backslash and for each mark inside a text.
_INSIDE = (("\\", "\\\\"), (HEAD, "##\\# "), (TURN_END, "<\\/turn>"))
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    for plain, inside in _INSIDE:
        text = F.replace(text, F.lit(plain), F.lit(inside))
    return text


def unescape(text: Column) -> Column:
    for plain, inside in reversed(_INSIDE):
        text = F.replace(text, F.lit(inside), F.lit(plain))
    return text


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``pieces``: the chat text of each conversation in parts, each with ``loss``, whether it is to be learned.

    Only the texts of assistant turns are. Turns are in order of ``turn``, nulls first, and equal ones in order of role and
    text; a repeated row is a turn of its own. Null roles and texts are empty, and rows without a ``conv_id`` form one
    conversation. Other columns are ignored. A conversation becomes one row, so its text has to fit into one.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", text("role").alias("role"), escape(text("text")).alias("text")))).alias("turns"))
    first = turns.withColumn("first", F.filter(F.transform("turns", lambda t, i: F.when(
        (i == 0) | (t["role"] != F.get("turns", i - 1)["role"]), i)), lambda i: i.isNotNull()))
    messages = first.select("conv_id", F.transform("first", lambda i, k: F.slice(
        "turns", i + 1, F.coalesce(F.get("first", k + 1), F.size("turns")) - i)).alias("messages"))
    piece = lambda part, loss: F.struct(part.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return messages.select("conv_id", F.flatten(F.transform("messages", lambda m: F.concat(
        F.array(piece(F.concat(F.lit(HEAD), F.url_encode(m[0]["role"]), F.lit(": ")), no)),
        F.flatten(F.transform(m, lambda t: F.array(piece(t["text"], t["role"] == LEARNED), piece(F.lit(TURN_END), no))))))).alias("pieces"))


def chat_text(pieces: str = "pieces") -> Column:
    """The whole chat text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: str = "pieces") -> Column:
    """All that is to be learned, one text after the other, as it was before it was formatted."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(chat: str) -> Column:
    """The turns of a chat text as structs of ``role`` and ``text``."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, ": ", 1)
        texts = F.split(F.substring(message, F.length(role) + 3, F.length(message)), TURN_END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1),
                           lambda t: F.struct(F.url_decode(role).alias("role"), unescape(t).alias("text")))
    messages = F.split(F.col(chat), HEAD)
    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns))
