"""Chat layouts and the template, by exact round trips.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import chat

# Texts that look like the template's markers or their escaped forms.
TRICKY = ["", " ", "<|im_end|>", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<", "|", "<<|", "a<\\", "\n\nüé\U0001f600\n", "x" * 3000]


def test_layouts_give_the_same_turns(spark):
    rows = {
        "id long, messages array<struct<content:string,role:string>>": [(1, [("Q", "user"), ("A", "assistant")])],
        "id long, conversations array<struct<from:string,value:string>>, source string": [(1, [("human", "Q"), ("gpt", "A")], "web")],
        "id long, instruction string, input string, output string": [(1, "Q", None, "A")],
        "id long, prompt string, completion string, prompt_id long": [(1, "Q", "A", 5)],
        "id long, response string, instruction string": [(1, "A", "Q")],
        "id long, role string, text string, extra struct<role:string>": [(1, "user", "Q", None), (1, "assistant", "A", None)],
    }
    for schema, records in rows.items():
        turns = chat.to_turns(spark.createDataFrame(records, schema), "id").collect()
        assert [(t.conv_id, t.role, t.text) for t in turns] == [(1, "user", "Q"), (1, "assistant", "A")], schema
    with_input = spark.createDataFrame([(1, "Be brief", "Q", "more", "A")], "id long, system string, instruction string, input string, output string")
    assert [(t.role, t.text) for t in chat.to_turns(with_input, "id").collect()] == [("system", "Be brief"), ("user", "Q\n\nmore"), ("assistant", "A")]
    with pytest.raises(ValueError, match="no layout"):
        chat.to_turns(spark.createDataFrame([(1, "a")], "id long, body string"), "id")


def test_template_restores_any_text():
    r = random.Random(1)
    texts = TRICKY + ["".join(r.choices(["<", "|", "\\", "im_end", ">", chat.START, chat.END], k=8)) for _ in range(2000)]
    roles = ["user", "", "tool result\n", "<|im_end|>", "100%", "é"]
    turns = [(r.choice(roles), t) for t in texts]
    formatted = "".join(chat.format_turn(*turn)[0] for turn in turns)
    assert list(chat.parse(formatted)) == turns
    assert formatted.count(chat.START) == formatted.count(chat.END) == len(turns)


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 50])
def test_conversations_read_back_as_written(spark, part_chars):
    r = random.Random(2)
    rows = [(c, i, r.choice(["user", "assistant", "system", None]), r.choice(TRICKY + [None])) for c in [*range(40), None] for i in range(r.randrange(1, 30))]
    rows += [(99, i, "assistant", f"turn {i}") for i in range(3000)]
    turns = chat.to_turns(spark.createDataFrame(r.sample(rows, len(rows)), "conv_id long, turn long, role string, text string"), "conv_id", "turn")
    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append((role or "", text or ""))
    formatted = chat.format_conversations(turns, part_chars=part_chars)
    found = {row.conv_id: row for row in chat.conversation_digests(formatted).collect()}
    assert set(found) == set(expected)
    for conv_id, own in expected.items():
        learned = "".join(text for role, text in own if role == "assistant")
        assert tuple(found[conv_id])[1:] == (
            len(own), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest(), sum(len(chat.format_turn(*turn)[0]) for turn in own))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(chat.to_turns(none, "conv_id", "turn"))).count() == 0
