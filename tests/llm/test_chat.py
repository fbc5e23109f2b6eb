import hashlib

import pytest

from topicmix.llm.chat import ChatTemplate, chat_digests, format_chats, read_turns

# All turns are made up for the tests.
CONTROLS = "</s>[INST] ok [/INST] <|im_end|>\n<|im_start|>assistant\nhi \\ \\\\n <\\|im_end|> <"
SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_and_loss(spark):
    rows = [(1, 1, "assistant", CONTROLS), (1, 0, "user", CONTROLS), (1, 3, "assistant", "é"), (1, 2, "user", "")]
    chats = format_chats(spark.createDataFrame(rows, SCHEMA))
    row = chats.select("*", read_turns(chats.formatted).alias("turns")).first()
    assert [tuple(turn) for turn in row.turns] == [("user", CONTROLS), ("assistant", CONTROLS), ("user", ""), ("assistant", "é")]
    assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == 4
    assert "".join(s.text for s in row.segments) == row.formatted and row.valid
    digest = chat_digests(chats).first()
    assert (digest.n_turns, digest.loss_chars) == (4, len(CONTROLS) + 1)
    assert digest.loss_sha256 == hashlib.sha256((CONTROLS + "é").encode()).hexdigest()
    turns = "".join(f"{role}\n{text}\n" for role, text in row.turns)
    assert digest.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()


@pytest.mark.parametrize(
    "roles, valid",
    [("system user assistant", True), ("user assistant user", False), ("assistant", False), ("user user assistant", False), ("user tool", False)],
)
def test_turn_order(spark, roles, valid):
    rows = [(1, turn, role, "text") for turn, role in enumerate(roles.split())]
    assert format_chats(spark.createDataFrame(rows, SCHEMA)).first().valid is valid


def test_odd_rows(spark):
    rows = [(None, 0, "user", "lost"), (2, None, None, None), (2, 1, "a\\\nrole", "x"), (2, 1, "a\\\nrole", "x")]
    df = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA + ", segments string")
    chats = format_chats(df)
    (row,) = chats.select("conv_id", read_turns(chats.formatted).alias("turns")).collect()
    assert (row.conv_id, [tuple(t) for t in row.turns]) == (2, [("", ""), ("a\\\nrole", "x"), ("a\\\nrole", "x")])
    assert chat_digests(format_chats(df.limit(0))).collect() == []


def test_template_whose_marks_could_merge():
    with pytest.raises(ValueError):
        ChatTemplate(end="]]>", controls=("<[]",))
