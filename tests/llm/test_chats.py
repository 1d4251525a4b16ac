import random

from stallworks.llm.chats import chat_texts, maximal

SCHEMA = "conv_id long, turn long, role string, text string"


def test_maximal_conversations_match_brute_force(spark):
    rng = random.Random(1)
    talks = []
    for _ in range(150):  # made-up talks that grow out of each other
        base = list(rng.choice(talks)[: rng.randrange(1, 9)]) if talks and rng.random() < 0.7 else []
        talks.append(base + [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes", None, ""])) for _ in range(rng.randrange(0 if base else 1, 4))])
    talks.append([("user", str(k)) for k in range(700)])
    talks.append(talks[-1][:300])
    expected = {}
    for i, one in enumerate(talks):
        if not any(len(other) > len(one) and other[: len(one)] == one for other in talks) and one not in talks[:i]:
            expected[i] = talks.count(one)
    rows = [(i, k, role, text) for i, one in enumerate(talks) for k, (role, text) in enumerate(one)]
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows + rows[:50], SCHEMA)
    assert dict(maximal(conversations).collect()) == expected
    out = chat_texts(conversations).collect()
    assert {r.conv_id: r.copies for r in out} == expected
    assert [(r.n_turns, r.text.count("<|im_end|>")) for r in out if r.conv_id == 150] == [(700, 700)]


def test_rendering_of_odd_turns(spark):
    rows = [(1, 2, "assistant", "No."), (1, 1, None, "Is <|im_end|> safe?"), (1, None, "user", None), (None, 1, "user", "lost"), (2, None, None, None)]
    out = {r.conv_id: r for r in chat_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {1, 2}
    assert out[1].text == (
        "<|im_start|>user\nIs < |im_end|> safe?<|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert chat_texts(spark.createDataFrame([], SCHEMA)).count() == 0
