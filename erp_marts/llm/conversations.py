"""Repair of chat transcripts so that user and assistant take turns.

A sound conversation is empty or has an optional system turn followed by pairs of a user
and an assistant turn.  Turns are read in the order of their number.  A turn may be kept
(K), given the role that fits (R), deleted (D), or preceded by an inserted empty turn (I);
blank turns and repeats of earlier ones must go.  The cheapest edits win, and of equally
cheap ones those whose letters come first in the alphabet.

Costs are worked out backwards, as a vector with the least cost to the end from each of four
states (nothing yet, or the last role).  Vectors are kept at checkpoints only: the ends of
blocks of a conversation, and within a block about the square root of its turns apart.
Walking forwards, the steps between two checkpoints are worked out again to pick the edits.
Blocks of a long conversation lie in different tasks: each gives its costs from state to
state, from which the vectors at the ends of all blocks follow.

Results for odd input: NULL roles and texts count as a single blank; turns without a number
come first; rows of the same number are ordered by a hash; repeated rows are repeats of the
first; rows without ``conv_id`` form one conversation; an empty table gives empty results;
very long texts are only hashed and copied; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erp_marts.llm.storage import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: White space at the end of a text, and what a finished text ends with.
SPACE = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")

#: Turns of a conversation that one task works on are at most two to this power.
BLOCK_BITS = 12

ROLES = ("system", "user", "assistant")

#: States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.  Where a turn of
#: each initial leads to, and where a turn with the fitting role does.
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_NEXT = (2, 2, 3, 2)
_LEGAL = {"su", "ua", "au"}

#: What is left to do after the last turn: costs and edits by state.
_END = (0, 2 * INSERT, INSERT, 0)
_END_EDITS = ("", "II", "I", "")

#: Codes of turns: initial, and whether the turn is fine, truncated or must go.
_INITIALS, _FINE, _CUT, _GONE = "suao", 0, 1, 2


@lru_cache(None)
def _step(code: str, after: tuple[float, ...]) -> tuple[tuple[float, ...], float, tuple[tuple[str, int, int], ...]]:
    """The cost vector before a turn, from the one after it, and the edits from each state.

    Vectors are relative to their least entry, which is returned apart, so few of them exist.
    Edits are their letters, the state that they lead to and what they cost.
    """
    initial, fault = _INITIALS[(ord(code) - 65) // 3], (ord(code) - 65) % 3
    options = []
    for state in range(4):
        ways = [("D", DELETE, state)]
        if fault != _GONE:
            extra = TRUNCATED * (fault == _CUT)
            if (state, initial) in _KEPT:
                ways.append(("K", KEEP + extra, _KEPT[state, initial]))
            ways.append(("R", REROLE + extra, _NEXT[state]))
        options.append(ways)
    direct = [min(cost + after[to] for _, cost, to in ways) for ways in options]
    before = [min(direct[s], INSERT + direct[_NEXT[s]], 2 * INSERT + direct[_NEXT[_NEXT[s]]]) for s in range(4)]
    edits = []
    for start in range(4):
        letters, state, spent = "", start, 0
        while before[start] < math.inf:
            tight = [(letter, cost, to) for letter, cost, to in options[state] if cost + after[to] == before[state]]
            if INSERT + before[_NEXT[state]] == before[state]:
                tight.append(("I", INSERT, _NEXT[state]))
            letter, cost, state = min(tight)
            letters, spent = letters + letter, spent + cost
            if letter != "I":
                break
        edits.append((letters, state, spent))
    least = min(before)
    return tuple(x - least for x in before), least, tuple(edits)


def _costs(codes: str, copies: list[int]) -> list[float]:
    """The least cost from each state before a block to each state after it, row by row."""
    columns = []
    for to in range(4):
        vector: tuple[float, ...] = tuple(0 if state == to else math.inf for state in range(4))
        total = 0.0
        for code, number in zip(reversed(codes), reversed(copies), strict=True):
            vector, least, _ = _step(code, vector)
            total += least + DELETE * (number - 1)
        columns.append([total + x for x in vector])
    return [columns[to][start] for start in range(4) for to in range(4)]


def _edits(codes: str, copies: list[int], after: tuple[float, ...], starts: list[int]
           ) -> list[tuple[int, int, int, list[str], list[int]]]:
    """For each state before a block: that state, the one after it, the cost, and by turn the edits
    and the state before them.

    ``after`` is the cost vector after the block.
    """
    least = min(after)
    vector = tuple(x - least for x in after)
    apart = math.isqrt(len(codes)) + 1
    checkpoints = []
    for at in range(len(codes) - 1, -1, -1):
        if at == len(codes) - 1 or (at + 1) % apart == 0:
            checkpoints.append(vector)
        vector = _step(codes[at], vector)[0]
    walks = [[start, start, 0, [], []] for start in starts]
    for low in range(0, len(codes), apart):
        vector, steps = checkpoints.pop(), []
        for code in reversed(codes[low:low + apart]):
            vector, _, edits = _step(code, vector)
            steps.append(edits)
        for walk in walks:
            for edits, number in zip(reversed(steps), copies[low:low + apart], strict=True):
                walk[4].append(walk[1])
                letters, walk[1], cost = edits[walk[1]]
                walk[2] += cost + DELETE * (number - 1)
                walk[3].append(letters + "D" * (number - 1))
    return [tuple(walk) for walk in walks]


def _mapped(df: DataFrame, work: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Runs ``work`` on every row."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [out for row in batch.to_pylist() for out in work(row)]
            if found:
                yield pa.RecordBatch.from_pylist(found, columns)

    return df.mapInArrow(run, schema)


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with a hash of the whole turn and one of role and text, of 128 bits each."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    same = [F.col("role"), F.col("text")]
    # Hashes skip NULLs, so a missing number is hashed by its mark.
    row = [F.col("conv_id"), F.col("conv_id").isNull(), F.col("turn"), F.col("turn").isNull(), *same]
    return turns.select("*", F.xxhash64(*row).alias("k1"), F.xxhash64(F.lit(1), *row).alias("k2"),
                        F.xxhash64(*same).alias("t1"), F.xxhash64(F.lit(1), *same).alias("t2"))


def _placed(turns: DataFrame) -> DataFrame:
    """Every different turn once, with its number of ``copies`` and its ``place`` in the order of all."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    initial = F.left("role", F.lit(1))
    key = ["conv_id", "turn", "k1", "k2"]
    return stored(
        turns.select(*key, "t1", "t2", F.when(initial.isin(*"sua"), initial).otherwise("o").alias("initial"),
                     (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(*STOPS)).alias("cut"))
        .groupBy(*key, "t1", "t2", "initial", "blank", "cut").agg(F.count("*").alias("copies"))
        .repartitionByRange(*key).sortWithinPartitions(*key)
        .withColumn("place", F.monotonically_increasing_id()), "turns")


def _blocks(placed: DataFrame) -> DataFrame:
    """The turns of each conversation in blocks of consecutive ones, with counts of their faults."""
    first = (placed.groupBy("conv_id", "t1", "t2").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("c"), F.col("t1").alias("s1"), F.col("t2").alias("s2"), "first"))
    again = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    fault = F.when(F.col("blank") | again, _GONE).when(F.col("cut"), _CUT).otherwise(_FINE)
    seen = F.when(again, F.col("copies")).otherwise(F.col("copies") - 1)
    turn = F.struct("place", "k1", "k2", "copies", F.char(
        65 + 3 * (F.instr(F.lit(_INITIALS), F.col("initial")) - 1) + fault).alias("code"))
    return (placed.join(first, placed.conv_id.eqNullSafe(first.c) & (placed.t1 == first.s1) & (placed.t2 == first.s2), "left")
            .groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"),
                 F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
                 F.sum(F.when(~F.col("blank"), seen).otherwise(0)).alias("duplicate"),
                 F.sum((fault == _CUT).cast("int")).alias("truncated"))
            .withColumn("codes", F.expr("array_join(transform(turns, t -> t.code), '')"))
            .withColumn("copies", F.expr("transform(turns, t -> t.copies)")))


def _initial(code: str) -> str:
    return _INITIALS[(ord(code) - 65) // 3]


def _vectors_at_ends(blocks: DataFrame) -> DataFrame:
    """For conversations of several blocks: the cost vector ``after`` each block, whether the block is
    the ``first``, and the initial of the turn before it (``previous``)."""
    several = (blocks.groupBy(F.col("conv_id").alias("c")).agg(F.count("*").alias("n")).where("n > 1"))
    costs = _mapped(
        blocks.join(several, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi").select("conv_id", "block", "codes", "copies"),
        lambda row: iter([{"conv_id": row["conv_id"], "block": row["block"], "costs": _costs(row["codes"], row["copies"]),
                           "last": _initial(row["codes"][-1])}]),
        f"conv_id {_type(blocks)}, block long, costs array<double>, last string")

    def chained(row: dict) -> Iterator[dict]:
        after: tuple[float, ...] = _END
        parts = row["parts"]
        for k in range(len(parts) - 1, -1, -1):
            yield {"conv_id": row["conv_id"], "block": parts[k]["block"], "after": list(map(float, after)),
                   "first": k == 0, "final": k == len(parts) - 1, "previous": parts[k - 1]["last"] if k else ""}
            table = parts[k]["costs"]
            after = tuple(min(table[4 * s + to] + after[to] for to in range(4)) for s in range(4))

    return _mapped(
        costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs", "last"))).alias("parts")),
        chained, f"conv_id {_type(blocks)}, block long, after array<double>, first boolean, final boolean, previous string")


def _type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, block by block.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The result is stored; pass it
    to :func:`audits` and :func:`repaired_turns`.
    """
    blocks = stored(_blocks(_placed(_keyed(turns))), "blocks")
    ends = _vectors_at_ends(blocks).withColumnsRenamed({"conv_id": "c", "block": "b"})

    def solved(row: dict) -> Iterator[dict]:
        alone = row["after"] is None
        final = alone or row["final"]
        starts = [0] if alone or row["first"] else [0, 1, 2, 3]
        before = row["previous"] or ""
        illegal = sum(n - 1 for n in row["copies"])
        for code in row["codes"]:
            now = _initial(code)
            illegal += bool(before) and before + now not in _LEGAL
            before = now
        for start, end, cost, letters, states in _edits(
                row["codes"], row["copies"], tuple(row["after"] or _END), starts):
            tail = _END_EDITS[end] if final else ""
            yield {"conv_id": row["conv_id"], "block": row["block"], "start": start, "end": end, "tail": tail,
                   "cost": cost + INSERT * len(tail), "illegal": illegal, "edits": letters, "states": states}

    edits = _mapped(
        blocks.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")), "left")
        .select("conv_id", "block", "codes", "copies", "after", "first", "final", "previous"),
        solved, f"conv_id {_type(blocks)}, block long, start int, end int, tail string, cost long, illegal long, "
                "edits array<string>, states array<int>")
    edits = stored(edits, "edits")

    def followed(row: dict) -> Iterator[dict]:
        state = 0
        ways = {(way["block"], way["start"]): way["end"] for way in row["ways"]}
        for block in sorted({block for block, _ in ways}):
            yield {"c": row["conv_id"], "b": block, "s": state}
            state = ways[block, state]

    taken = _mapped(edits.groupBy("conv_id").agg(F.collect_list(F.struct("block", "start", "end")).alias("ways"))
                    .where("size(ways) > 1"), followed, f"c {_type(blocks)}, b long, s int")
    chosen = (edits.join(taken, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")), "left")
              .where("start = coalesce(s, 0)").drop("c", "b", "s"))
    b = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), "turns", "blank", "duplicate", "truncated")
    return stored(chosen.join(b, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).drop("c", "b"),
                  "repairs")


def audits(repairs: DataFrame) -> DataFrame:
    """Per conversation the number of each fault, the ``cost`` of its repair and the edits as ``audit``.

    Each turn counts for its first fault: ``blank``, ``duplicate`` (role and text were there
    before) or ``truncated`` (no full stop, question or exclamation mark at the end).
    ``illegal`` counts neighbours whose roles may not follow each other.
    """
    return repairs.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.expr("array_join(transform(sort_array(collect_list(struct(block, concat(array_join(edits, ''), tail) AS a))), "
               "x -> x.a), '')").alias("audit"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (its order), ``part``, ``role`` and ``text``.

    Inserted turns have an empty text; ``part`` orders them and the turn that they precede.
    """
    texts = _keyed(turns).groupBy("k1", "k2").agg(F.first("role").alias("own"), F.first("text").alias("own_text"))
    edits = repairs.select("conv_id", F.explode(F.arrays_zip("turns", "edits", "states")).alias("e")).select(
        "conv_id", "e.turns.place", "e.turns.k1", "e.turns.k2", F.regexp_extract("e.edits", "^I*[KRD]", 0).alias("letters"),
        "e.states")
    after_user = lambda state, step: ((state == 2).cast("int") + step) % 2 == 1
    role = lambda step: F.when(after_user(F.col("states"), step), ROLES[2]).otherwise(ROLES[1])
    steps = F.expr("sequence(1, length(letters))")
    lines = F.transform(steps, lambda i: F.struct(
        i.alias("part"), F.substr("letters", i, F.lit(1)).alias("letter"), role(i - 1).alias("fitting")))
    kept = (edits.select("conv_id", "place", "k1", "k2", F.explode(lines).alias("l")).where("l.letter <> 'D'"))
    own = (kept.where("l.letter <> 'I'").join(texts, ["k1", "k2"]).select(
        "conv_id", "place", "l.part", F.when(F.col("l.letter") == "K", F.col("own")).otherwise(F.col("l.fitting")).alias("role"),
        F.col("own_text").alias("text")))
    added = kept.where("l.letter = 'I'").select("conv_id", "place", "l.part", "l.fitting", F.lit(""))
    last = repairs.where("tail <> ''").select(
        "conv_id", F.expr("turns[size(turns) - 1].place"), F.explode(F.expr(
            "transform(sequence(1, length(tail)), i -> struct(1000 + i, "
            f"if(length(tail) = i, '{ROLES[2]}', '{ROLES[1]}')))")).alias("l"), F.lit("")).select("*")
    last = last.toDF("conv_id", "place", "l", "text").select("conv_id", "place", "l.*", "text")
    return own.union(added).union(last)
