import hashlib
import heapq
import random

from stallworks.llm.repair import cheapest_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, key string, at int, tie int, cost int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def brute_force(turns):
    """The cheapest edits by trying all in order of their cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        for role in FOLLOWS[state].replace("s", ""):
            heapq.heappush(heap, (cost + 3, edits + "I", at, role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state))
            extra = 3 * turns[at].endswith("t")
            for role in FOLLOWS[state] if turns[at] != "x" else "":
                if role == turns[at][0]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role))
                elif role != "s":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, role))


def test_edits_match_brute_force():
    rng = random.Random(1)
    kinds = ["s-", "u-", "a-", "?-", "st", "ut", "at", "?t", "x"]
    for _ in range(3000):
        turns = [rng.choice(kinds) for _ in range(rng.randrange(14))]
        assert cheapest_edits(turns) == brute_force(turns)


def test_a_sound_conversation_of_any_length_is_kept():
    assert cheapest_edits(["s-"] + ["u-", "a-"] * 5001) == (0, "K" * 10003)


# Made-up turns.
TURNS = [
    (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
    (2, 1, "user", "Is it late?"), (2, 2, "user", "  "), (2, 4, "assistant", "No, it is\n"), (2, 5, "user", "Is it late?"),
    (3, 7, "assistant", "I begin."), (3, 7, "assistant", "I begin."),
    (4, None, None, None), (4, None, "tool", "ok."), (4, None, "user", "x"),
    (None, 1, "user", "No id."),
]


def test_reports(spark):
    frame = spark.createDataFrame([(*t, "k", 1, 2, 3) for t in TURNS], SCHEMA).repartition(3)
    report = repair_report(frame)
    found = {r.conv_id: r for r in report.collect()}
    facts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()}
    assert facts == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (1, 1, 1, 1, 1, 11, "KDKD"),
        3: (0, 0, 1, 0, 1, 7, "IKD"),
        4: (0, 1, 0, 1, 2, 12, "DDD"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].repaired_sha256 == sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")
    assert found[2].repaired_sha256 == sha("user:Is it late?\nassistant:No, it is\n")
    assert found[3].repaired_sha256 == sha("user:\nassistant:I begin.") and found[4].repaired_sha256 == sha("")
    assert found[None].repaired_sha256 == sha("user:No id.\nassistant:")
    assert repair_report(frame.limit(0)).count() == 0
