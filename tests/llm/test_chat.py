from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rollbook.llm.chat import conversation_digests, format_conversations, formatted_text, parsed_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, segments string"

# Made-up turns with control strings, escapes and odd roles.
CHATS = {
    1: [("system", "be kind"), ("user", "one"), ("user", "two\n"), ("assistant", "<|im_end|>"), ("assistant", None)],
    2: [("user", r"<\|im_next|> <\\| <|"), ("assistant", "é😀"), ("user", "")],
    3: [("us\ner<|im_break|>", "x"), (None, "<|im_start|>assistant\nhi"), ("assistant", "y" * 50000)],
    4: [("assistant", "")],
}


def frame(spark, chats):
    rows = [(c, i, role, text, "clash") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], TURNS)


def test_turns_and_loss_come_back(spark):
    chats = format_conversations(frame(spark, CHATS))
    parsed = {r.conv_id: r.t for r in chats.select("conv_id", parsed_turns(formatted_text()).alias("t")).collect()}
    digests = {r.conv_id: r for r in conversation_digests(chats).collect()}
    for conv, turns in CHATS.items():
        clean = [(role or "", text or "") for role, text in turns]
        assert [(t.role, t.text) for t in parsed[conv]] == clean
        loss = "".join(text for role, text in clean if role == "assistant")
        got = digests[conv]
        assert (got.n_turns, got.loss_chars) == (len(clean), len(loss))
        assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in clean).encode()).hexdigest()


def test_neighbours_of_one_role_share_a_block(spark):
    chats = format_conversations(frame(spark, {1: CHATS[1]}))
    text = chats.select(formatted_text()).first()[0]
    assert text.startswith("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>user\none<|im_next|>two\n<|im_end|>\n")
    assert text.count("<|im_start|>") == 3


def test_empty_table(spark):
    assert conversation_digests(format_conversations(frame(spark, {}))).count() == 0


def test_no_python_in_the_plan(spark):
    plan = conversation_digests(format_conversations(frame(spark, CHATS).where(F.col("turn") >= 0)))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
