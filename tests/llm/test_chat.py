import random

import pytest
from pyspark.sql import functions as F

from skytrace.llm import chat

# Every conversation here is made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, window string, tokens string"
MARKS = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<\\\\|im_end|>\n", "<", "|", "\\", "\n", " word", "é", "𝒳"]


def formatted(spark, turns, **options):
    turns = spark.createDataFrame([(*turn, "clashing", "clashing") for turn in turns], SCHEMA)
    return chat.format_conversations(turns, **options)


def read(windows) -> dict:
    return {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in chat.read_back(windows).collect()}


def expected(turns) -> dict:
    found: dict = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        found.setdefault(conv, ([], []))[0].append((role or "", text or ""))
        if role == "assistant":
            found[conv][1].append(text or "")
    return found


def test_marks_inside_texts_come_back(spark):
    choose = random.Random(1)
    turns = [
        (conv, turn, choose.choice(["user", "assistant", "system", "a\nb|<", None]), "".join(choose.choices(MARKS, k=choose.randrange(9))))
        for conv in range(40)
        for turn in range(choose.randrange(1, 9))
    ]
    assert read(formatted(spark, turns)) == expected(turns)


def test_odd_rows(spark):
    turns = [(1, None, "user", None), (1, 0, "assistant", ""), (1, 0, "assistant", ""), (1, 0, "user", "b"), (2, 5, "system", "alone"), (3, 0, None, None)]
    assert read(formatted(spark, turns)) == expected(turns)
    assert read(formatted(spark, [])) == {}


@pytest.mark.parametrize("system", [True, False])
def test_windows_keep_the_budget_and_repeat_system_turn_and_history(spark, system):
    choose = random.Random(2)
    turns = [(1, n, "assistant" if n % 2 else "user", f"turn {n} " + "word " * choose.randrange(40)) for n in range(1, 300)]
    if system:
        turns.append((1, 0, "system", "Be brief."))
    turns.append((1, 300, "user", "word " * 5000))
    windows = formatted(spark, turns, budget=400, history=100)
    assert read(windows) == expected(turns)
    rows = windows.select("*", chat.read_turns(F.col("text")).alias("all"), chat.new_turns(windows).alias("new")).orderBy("window").collect()
    assert len(rows) > 20
    texts = [text for *_, text in sorted(turns, key=lambda turn: turn[1])]
    done = 0
    for row in rows:
        inside = [turn["text"] for turn in row["all"]]
        if system:
            assert inside[0] == "Be brief."
            inside = inside[1:]
        new = len(row["new"]) - (system and done == 0)
        start = done + (system and done == 0)
        before = len(inside) - new
        assert inside == texts[start - before : start + new]
        assert row["tokens"] <= 400 or new == 1
        assert before or start <= 1 or new == 1
        done = start + new
    assert done == len(turns)
    assert rows[-1]["tokens"] > 5000


def test_repeated_answers_are_not_targets_again(spark):
    turns = [(1, n, "assistant" if n % 2 else "user", f"turn {n} " + "word " * 20) for n in range(60)]
    windows = formatted(spark, turns, budget=300, history=100).collect()
    assert any(row["repeated"] for row in windows)
    assert all(target["start"] >= row["repeated"] for row in windows for target in row["targets"])
    assert sum(len(row["targets"]) for row in windows) == 30
