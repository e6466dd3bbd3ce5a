"""Branches of reply trees and their format.  All messages here are made up for the tests."""

import hashlib
import random

from churnlens.llm import reply_trees as rt

MESSAGES = "tree string, message long, role string, text string, text_length int"
LINKS = "tree string, message long, parent long, score double"


def _formatted(spark, messages, links, best=1):
    rows = rt.format_branches(spark.createDataFrame([(*m, 0) for m in messages], MESSAGES),
                              spark.createDataFrame(links, LINKS), best).collect()
    return {(r.tree, r.branch): list(rt.parse_turns(r.text)) for r in rows}


def test_texts_survive_the_format():
    numbers = random.Random(1)
    bits = ["<", "[", "\\", "|", ">", "/", "s>", "INST]", "[/INST]", "</s>", "<|im_end|>", "<|im_start|>", "\n",
            "<<SYS>>", "<</SYS>>", "n", "é", "user"]
    for _ in range(20_000):
        text = "".join(numbers.choices(bits, k=numbers.randint(0, 8)))
        hidden = rt.escape(text)
        assert rt.restore(hidden) == text and rt.restore_role(rt.escape_role(text)) == text
        assert not any(c in hidden for c in ("</s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>", "<<SYS>>"))
        assert "\n" not in rt.escape_role(text)
        assert list(rt.parse_turns(f"{rt.TURN}user\n{hidden}{rt.TURN_END}")) == [("user", text)]


def test_best_branches_of_a_tree(spark):
    # 1 - 2 - 4 - 5 and 1 - 3; the short branch has the higher mean.
    links = [("a", 1, None, 1.0), ("a", 2, 1, 0.0), ("a", 3, 1, 5.0), ("a", 4, 2, 2.0), ("a", 5, 4, None)]
    # A reply to a missing message, one to itself, a circle with a reply, a null tree, and no id.
    links += [("b", 1, 9, 1.0), ("b", 2, 2, 0.5), ("c", 1, 2, 1.0), ("c", 2, 1, 1.0), ("c", 3, 1, 1.0),
              (None, 1, None, 1.0), (None, 2, 1, 1.0), ("d", None, 1, 1.0)]
    messages = [(t, m, "user" if m == 1 else "assistant", f"{t}{m}") for t, m, *_ in links]

    def texts(best):
        return {key: [text for _, text in turns]
                for key, turns in _formatted(spark, messages, links, best).items()}

    assert texts(1) == {("a", 3): ["a1", "a3"], ("b", 1): ["b1"], (None, 2): ["None1", "None2"]}
    assert texts(2) == {**texts(1), ("a", 5): ["a1", "a2", "a4", "a5"], ("b", 2): ["b2"]}


def _expected(turns):
    """What describe_conversations should give, from plain lists."""
    found = {}
    for conversation in {t[0] for t in turns}:
        own = [t for t in turns if t[0] == conversation]
        own.sort(key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        every = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        found[conversation] = (len(own), hashlib.sha256(every.encode()).hexdigest(), len(learned),
                               hashlib.sha256(learned.encode()).hexdigest())
    return found


def _described(turns):
    rows = rt.describe_conversations(rt.format_branches(*rt.messages_in_order(turns))).collect()
    found = {r.tree: tuple(r)[2:6] for r in rows}
    assert len(found) == len(rows)
    return found


def test_tables_of_conversations(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet").repartition(5)
    assert _described(turns) == _expected([tuple(r) for r in turns.select(
        "conv_id", "turn", "role", "text").collect()])
    assert _described(turns.limit(0)) == {}


def test_long_conversations_go_on_in_further_rows(spark, monkeypatch):
    monkeypatch.setattr(rt, "PIECE_CHARS", 500)
    turns = [(c, i, "assistant" if i % 2 else "user", f"turn {i} </s>" * (i % 7)) for c in (1, 2) for i in range(150)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = rt.format_branches(*rt.messages_in_order(table))
    assert formatted.count() > 20
    assert _described(table) == _expected(turns)
