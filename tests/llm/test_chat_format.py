"""Chat texts read back turn by turn. All conversations here are made up for the tests."""

from pyspark.sql import functions as F

from ratelens.llm.chat_format import chat_text, format_conversations, learned_text, read_turns

SCHEMA = "text string, conv_id long, role string, turn long, pieces int"  # pieces clashes with a column of the result on purpose


def formatted(spark, rows):
    chats = format_conversations(spark.createDataFrame([(t, c, r, n, 0) for c, n, r, t in rows], SCHEMA))
    found = chats.select("conv_id", chat_text().alias("chat"), learned_text().alias("learned"))
    return {r["conv_id"]: r for r in found.select("*", read_turns("chat").alias("turns")).collect()}


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    got = formatted(spark, [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 3, "assistant", "d")])[1]
    assert got["chat"] == "### user: a</turn>b</turn>### assistant: c</turn>d</turn>" and got["learned"] == "cd"


def test_any_text_can_be_read_back(spark):
    parts = ["\\", "#", "### ", "</turn>", "<\\/turn>", "##\\# ", ": ", "\n", "é", "### assistant: ", "", " ", "<", "/turn>"]
    texts = [a + b + c for a in parts for b in parts for c in ("", "\\", "# ")] + [None, "x" * 300_000]
    rows = [(k % 7, k // 7, ("user", "assistant", "assistant", None, "### x: </turn>")[k % 5], t) for k, t in enumerate(texts)]
    got = formatted(spark, rows)
    for conv in range(7):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == turns
        assert got[conv]["learned"] == "".join(t for r, t in turns if r == "assistant")
        assert got[conv]["chat"].count("</turn>") == len(turns)


def test_odd_rows(spark):
    got = formatted(spark, [(None, None, None, None), (5, 1, "user", "b"), (5, None, "user", "a"), (5, 1, "user", "b"), (5, 1, "assistant", "z")])
    assert [tuple(t) for t in got[5]["turns"]] == [("user", "a"), ("assistant", "z"), ("user", "b"), ("user", "b")]
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]
    assert formatted(spark, []) == {}
    assert format_conversations(spark.range(0).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"), F.lit(None).alias("role"), F.lit("").alias("text"))).count() == 0
