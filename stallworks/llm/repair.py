"""Repair of conversations whose turns don't alternate as they should.

A conversation is sound if it has no turns at all, or an optional system turn and
then pairs of a user's and an assistant's turn.  Blank and repeated turns go; the
others are kept, given another role, or completed by empty turns, at the lowest cost
in all.  That is an edit distance to a small automaton, found with the Four Russians'
tables: the costs from here to the end, for each state, are normalised to few possible
vectors, and for each vector and every block of turns it is computed once which vector
stands before the block.  A conversation is read block by block from its end.  The
blocks are then opened from the first one on, each one's vectors filled in from its
end, so that the first of several equally cheap edits can be taken at every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallworks.operators.batches import materialize
from stallworks.operators.ranking import join_small_groups

KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3  # costs; the last for each truncated turn that stays
BLOCK = 4  # turns read with one lookup
ROWS = 2000  # in a batch of results
ROLES = {"u": "user", "a": "assistant"}

# States are the last role so far, "" before the first one.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role to insert or to give
_STATES = tuple(_NEXT)
# A turn is its role and what is wrong with it: nothing, truncated, or to be deleted.
_TURNS = tuple(r + f for r, f in product("sua?", "-t")) + ("x",)

_SPACE = " \t\n\x0b\x0c\r"


def _edits(state: str, turn: str) -> Iterator[tuple[str, int, str]]:
    """What may happen to a turn, in the order of the letters: letter, cost and
    state behind it."""
    yield "D", DELETE, state
    if turn != "x":
        role, extra = turn[0], TRUNCATED * (turn[1] == "t")
        if role == _NEXT[state] or (role == "s" and state == ""):
            yield "K", KEEP + extra, role
        yield "R", REROLE + extra, _NEXT[state]


def _with_inserts(costs: dict[str, int]) -> tuple[int, ...]:
    for _ in _STATES:
        costs = {s: min(c, INSERT + costs[_NEXT[s]]) for s, c in costs.items()}
    return tuple(costs.values())


END = _with_inserts({"": 0, "s": 1 << 20, "u": 1 << 20, "a": 0})


@cache
def _before(after: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """The costs to the end before a turn, from those behind it."""
    behind = dict(zip(_STATES, after))
    return _with_inserts({s: min(c + behind[t] for _, c, t in _edits(s, turn)) for s in _STATES})


@cache
def block_table() -> dict[tuple[tuple[int, ...], tuple[str, ...]], tuple[tuple[int, ...], int]]:
    """For every vector that can occur and every block: the vector before the block
    and what all its costs have grown by."""
    norm = lambda v: (tuple(c - min(v) for c in v), min(v))
    vectors, found = [END], {END}
    for vector in vectors:  # grows until no turn leads to a new one
        new = {norm(_before(vector, t))[0] for t in _TURNS} - found
        vectors += sorted(new)
        found |= new
    steps = {(v, (t,)): norm(_before(v, t)) for v in vectors for t in _TURNS}
    table = dict(steps)
    for _ in range(BLOCK - 1):
        longer = {}
        for (v, turns), (mid, grown) in table.items():
            for t in _TURNS:
                first, more = steps[mid, (t,)]
                longer[v, (t, *turns)] = first, grown + more
        table = longer
    return table


@cache
def _open_block(after: tuple[int, ...], turns: tuple[str, ...], state: str) -> tuple[str, str]:
    """The cheapest edits of a block from ``state`` on, the first letters of equally
    cheap ones, and the state behind it."""
    behind = [after]
    for turn in reversed(turns):
        behind.insert(0, _before(behind[0], turn))
    letters = ""
    for at, turn in enumerate(turns):
        cost = lambda k, s: behind[k][_STATES.index(s)]
        while True:
            choices = [(e, c + cost(at + 1, s), s) for e, c, s in _edits(state, turn)] + [("I", INSERT + cost(at, _NEXT[state]), _NEXT[state])]
            letter, _, state = min(c for c in choices if c[1] == cost(at, state))
            letters += letter
            if letter != "I":
                break
    return letters, state


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """The lowest cost to repair a conversation and its edits: D(elete), I(nsert),
    K(eep) and R(erole), the first in the alphabet of equally cheap ones."""
    odd = len(turns) % BLOCK  # the first block may be shorter
    blocks = [tuple(turns[k : k + BLOCK]) for k in range(odd, len(turns), BLOCK)]
    vector, total, after = END, 0, []
    for block in reversed(blocks):
        after.append(vector)
        vector, grown = block_table()[vector, block]
        total += grown
    after = after[::-1]
    if odd:
        blocks.insert(0, tuple(turns[:odd]))
        after.insert(0, vector)
        for turn in reversed(blocks[0]):
            vector = _before(vector, turn)
    state, edits = "", []
    for block, behind in zip(blocks, after):
        letters, state = _open_block(behind, block, state)
        edits.append(letters)
    return total + vector[0], "".join(edits) + {"s": "II", "u": "I"}.get(state, "")


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with the columns that they are sorted by: turn numbers, null ones
    first, and for equal ones the role and text."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.select("conv_id", F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text"))
    # ids may be null, which neither joins nor groups of rows in Python tell apart from others
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    tie = F.struct(F.left("text", F.lit(32)).alias("start"), F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"))
    return turns.withColumns({"key": key, "at": F.coalesce("turn", F.lit(-(1 << 63))), "tie": tie})


def _sorted(turns: DataFrame, *order: str) -> DataFrame:
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return turns.repartition(n, "key").sortWithinPartitions("key", *order)


def _fault() -> Column:
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    return F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t")


def diagnoses(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: missing turn numbers (``gaps``), ``blank``,
    ``duplicate`` and ``truncated`` turns, neighbours in an ``illegal`` order, and the
    ``cost`` and edits (``audit``) of the cheapest repair.

    Each turn counts for its first fault only.  A duplicate has the role and text of
    an earlier turn; a truncated one doesn't end in ``.``, ``!`` or ``?``.  Null roles
    and texts are empty, turns without a number come first, and a null id is a
    conversation of its own.  A task keeps one letter for each turn of a
    conversation, no more than its audit takes; texts stay with Spark."""
    spark = conversations.sparkSession
    turns = _turns(conversations)
    light = turns.select("key", "conv_id", "turn", "at", "role", "tie", F.left("role", F.lit(1)).alias("initial"), _fault().alias("fault"))
    light = materialize(spark, light.withColumns({"a": F.xxhash64("role", "tie.a"), "b": F.xxhash64("role", "tie.b")}))
    repeated = light.groupBy("key", "a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = join_small_groups(light, repeated, ["key", "a", "b"]).withColumn("again", F.coalesce(F.col("at") > F.col("first"), F.lit(False)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, key, before, initials, faults = [], None, None, [], []
        for batch in batches:
            for conv, initial, fault, again, *same in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != key:
                    if initials:
                        done.append((key, *_diagnose("".join(initials), "".join(faults))))
                    key, before, initials, faults = conv, None, [], []
                initials.append(initial if initial in ("s", "u", "a") else "?")
                faults.append("d" if fault != "b" and (again or same == before) else fault)
                before = same
            if len(done) >= ROWS:
                yield _rows(done, _DIAGNOSIS)
                done = []
        if initials:
            done.append((key, *_diagnose("".join(initials), "".join(faults))))
        yield _rows(done, _DIAGNOSIS)

    ordered = _sorted(marked, "at", "role", "tie").select("key", "initial", "fault", "again", "at", "a", "b")
    found = ordered.mapInArrow(read, ", ".join(f"{c} {t}" for c, t in _DIAGNOSIS.items()))
    numbers = light.select("key", "conv_id", "turn").distinct().groupBy("key").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    return numbers.join(found, "key").select("conv_id", "gaps", *list(_DIAGNOSIS)[1:])


_DIAGNOSIS = {"key": "string", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}


def _rows(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in rows], pa.schema([(c, kinds[t]) for c, t in columns.items()]))


def _diagnose(initials: str, faults: str) -> tuple[int, int, int, int, int, str]:
    legal = sum(pair in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    turns = ["x" if f in "bd" else r + f for r, f in zip(initials, faults)]
    return faults.count("b"), faults.count("d"), faults.count("t"), len(initials) - 1 - legal, *cheapest_edits(turns)


def repaired_turns(conversations: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """``key``, ``place``, ``role`` and ``text`` of the turns after the
    repair, in order within each partition.  ``diagnosed`` are the same conversations'
    diagnoses.  Inserted turns are empty; of deleted ones none is left.

    The turns of a conversation pass through one task one after the other, behind
    the edits for them."""
    turns = _turns(conversations).select("key", F.lit(1).alias("kind"), "at", "role", "tie", "text")
    edits = _turns(diagnosed.select("conv_id", F.lit(0).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")))
    both = turns.unionByName(edits.select("key", F.lit(0).alias("kind"), "at", "role", "tie", "text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, state, out = "", 0, 0, "", []

        def emit(role: str, text: str) -> None:
            nonlocal place
            out.append((key, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while edits[at : at + 1] == "I":
                state = _NEXT[state]
                emit(ROLES[state], "")
                at += 1

        for batch in batches:
            for key, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    edits, at, place, state = text, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit == "K":
                        state = role[0]
                        emit(role, text)
                    elif edit == "R":
                        state = _NEXT[state]
                        emit(ROLES[state], text)
                insert()
            yield _rows(out, _REPAIRED)
            out = []

    ordered = _sorted(both, "kind", "at", "role", "tie").select("key", "kind", "role", "text")
    return ordered.mapInArrow(apply, ", ".join(f"{c} {t}" for c, t in _REPAIRED.items()))


_REPAIRED = {"key": "string", "place": "long", "role": "string", "text": "string"}


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``key`` and ``repaired_sha256``, the hash of ``role:text`` of all turns with line
    breaks between them, for turns as ``repaired_turns`` returns them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last, digest = [], None, None
        for batch in batches:
            for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _rows(done, _DIGEST)
            done = []
        yield _rows([(last, digest.hexdigest())] if digest else [], _DIGEST)

    return turns.select("key", "role", "text").mapInArrow(read, "key string, repaired_sha256 string")


_DIGEST = {"key": "string", "repaired_sha256": "string"}


def repair_report(conversations: DataFrame) -> DataFrame:
    """The diagnosis of every conversation with the hash of its repaired transcript,
    that of an empty text where no turn is left."""
    diagnosed = materialize(conversations.sparkSession, diagnoses(conversations))
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key")
    digests = transcript_digests(repaired_turns(conversations, diagnosed))
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return diagnosed.select(key, "*").join(digests, "key", "left").select(*diagnosed.columns, digest)
