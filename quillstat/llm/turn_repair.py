"""Repair of the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Edits are D (delete a turn, 3), I (insert an empty user or assistant turn, 2), K (keep, 0) and R
(give a turn the role user or assistant, 2); a turn that stays although its text breaks off costs 1 more. Blank
and repeated turns must go. Of the cheapest ways the one whose letters come first in the alphabet is taken.

A conversation is cut into blocks. Each block is searched depth first for the best edits between
any role before it and any role at its end, all blocks side by side; then the blocks are chained.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.session import cut_lineage

#: Turn numbers to a block, and turns searched at a time if a block has more.
BLOCK = 256
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or changed turn has after each role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
#: Role initials that may be kept after each role, and where they lead.
KEEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
KEEPS_ANY = ("s", "u", "a")
REACHES = ((START, SYSTEM, USER, ASSISTANT), (SYSTEM, USER, ASSISTANT), (USER, ASSISTANT), (USER, ASSISTANT))
FAULTS = ("blank", "duplicate", "truncated")
_MUST_GO, _LEGAL, _NEVER = "x", ("su", "ua", "au"), 1 << 60


def _least_rest(turns: str) -> list[int]:
    """For every place, a cost that the edits from there on can't undercut.

    Counts what each turn costs at least, and 2 for every separate pair of neighbours that can't both be kept.
    """
    least, following = [0], ""
    for turn in reversed(turns):
        role = turn.lower()
        if turn == _MUST_GO:
            least.append(least[-1] + 3)
            continue
        cost = int(role != turn or turn == "+")
        if role in "-+":
            cost, following = cost + 2, ""
        elif following and role + following not in _LEGAL:
            cost, following = cost + 2, ""
        else:
            following = role
        least.append(least[-1] + cost)
    return least[::-1]


def _first_costs(turns: str, state: int) -> list[int]:
    """For every end, one more than the cost of keeping what fits and changing the roles of the rest."""
    cost = 1
    for turn in turns:
        if turn == _MUST_GO:
            cost += 3
            continue
        role = turn.lower()
        kept = KEEPS[state].get(role)
        cost += int(role != turn or turn == "+") + (0 if kept else 2)
        state = kept or NEXT[state]
    costs = [_NEVER] * 4
    while cost < costs[state]:
        costs[state] = cost
        state, cost = NEXT[state], cost + 2
    return costs


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int) -> tuple[tuple[int, int, str], ...]:
    """The best edits of a block that follows the role `start`: (end, cost, letters) for each role it can end with.

    `turns` has a letter for each turn: its role's initial (s, u, a, or - for others), a
    capital (or +) if its text breaks off, x if it must go.

    Children are visited in alphabetical order, so of two ways to the same node at the same cost the first is
    the better one, and a node is opened again only at a lower cost. A way is given up once it can't beat the best one
    known for any end it can reach.
    """
    n, rest, best = len(turns), _least_rest(turns), _first_costs(turns, start)
    letters: list[str] = []
    found: dict[int, str] = {}
    opened: dict[tuple[int, int], int] = {}
    stack = [(0, start, 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        if letter:
            del letters[depth - 1:]
            letters.append(letter)
        if opened.get((at, state), _NEVER) <= cost or all(cost + rest[at] >= best[end] for end in REACHES[state]):
            continue
        opened[at, state] = cost
        if at == n and cost < best[state]:
            best[state], found[state] = cost, "".join(letters)
        turn, depth = turns[at] if at < n else "", depth + 1
        if turn and turn != _MUST_GO:
            role = turn.lower()
            broken = int(role != turn or turn == "+")
            if not KEEPS[state].get(role) == NEXT[state]:
                stack.append((at + 1, NEXT[state], cost + 2 + broken, depth, "R"))
            if role in KEEPS[state]:
                stack.append((at + 1, KEEPS[state][role], cost + broken, depth, "K"))
        stack.append((at, NEXT[state], cost + 2, depth, "I"))
        if turn:
            stack.append((at + 1, state, cost + 3, depth, "D"))
    return tuple((end, best[end], text) for end, text in sorted(found.items()))


def _streamed(rows: DataFrame, body: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Run `body` over the rows of each partition, in order, a batch at a time."""
    kind = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = body(row for batch in batches for row in batch.to_pylist())
        while some := list(islice(out, 4096)):
            yield pa.RecordBatch.from_pylist(some, schema=kind)

    return rows.mapInArrow(run, schema)


def _blocks(rows: Iterator[dict]) -> Iterator[dict]:
    """Counts and best edits of every run of at most BLOCK turns; rows come ordered by conversation, block, turn, role and digest."""
    for (conv, block), turns in groupby(rows, key=itemgetter("conv_id", "block")):
        before: dict = {}
        for part in count():
            some = list(islice(turns, BLOCK))
            if not some:
                break
            yield _searched(some, before) | {"conv_id": conv, "block": block, "part": part}
            before = some[-1]


def _searched(turns: list[dict], before: dict) -> dict:
    """Counts and best edits of `turns`, which follow the turn `before` of the same block."""
    faults, letters, numbers = Counter(), "", set()
    for row in turns:
        same = before and all(row[c] == before[c] for c in ("turn", "role", "digest"))
        fault = "duplicate" if same and row["fault"] != "blank" else row["fault"]
        faults[fault] += 1
        role = row["initial"] if row["initial"] in KEEPS_ANY else "-"
        letters += _MUST_GO if fault in ("blank", "duplicate") else role if not fault else "+" if role == "-" else role.upper()
        if not before or row["turn"] != before["turn"]:
            numbers.add(row["turn"])
        before = row
    initials, known = [row["initial"] for row in turns], [row["turn"] for row in turns if row["turn"] is not None]
    return {"first": initials[0], "last": initials[-1], "illegal": sum(a + b not in _LEGAL for a, b in pairwise(initials)),
            "least": min(known, default=None), "most": max(known, default=None), "distinct": len(numbers - {None}), **{f: faults[f] for f in FAULTS},
            "ways": [{"entry": entry, "end": end, "cost": cost, "edits": edits}
                     for entry in range(4) for end, cost, edits in cheapest_edits(letters, entry)]}


def _chained(blocks: Iterator[dict]) -> Iterator[dict]:
    """Join the blocks of each conversation; a way is (cost, letters, (the way before, block, entry, letters))."""
    for conv, parts in groupby(blocks, key=itemgetter("conv_id")):
        best = {START: (0, "", None)}
        least, most, distinct, last = None, None, 0, None
        total = dict.fromkeys((*FAULTS, "illegal"), 0)
        for part in parts:
            after: dict[int, tuple] = {}
            for way in part["ways"]:
                if way["entry"] in best:
                    cost, edits, chain = best[way["entry"]]
                    new = (cost + way["cost"], edits + way["edits"], (chain, part["block"], way["entry"], way["edits"]))
                    if way["end"] not in after or new[:2] < after[way["end"]][:2]:
                        after[way["end"]] = new
            best = after
            for name in total:
                total[name] += part[name]
            total["illegal"] += last is not None and last + part["first"] not in _LEGAL
            last, distinct = part["last"], distinct + part["distinct"]
            if part["least"] is not None:
                least, most = part["least"] if least is None else least, part["most"]
        cost, edits, chain = min((best[end] for end in (START, ASSISTANT) if end in best), key=itemgetter(0, 1))
        plan: list[dict] = []
        while chain:
            chain, block, entry, piece = chain
            if plan and plan[-1]["block"] == block:
                piece += plan.pop()["edits"]
            plan.append({"block": block, "entry": entry, "edits": piece})
        place = 0
        for piece in reversed(plan):
            piece["place"] = place
            place += len(piece["edits"]) - piece["edits"].count("D")
        yield {"conv_id": conv, "gaps": 0 if least is None else most - least + 1 - distinct, **total, "cost": cost, "audit": edits, "plan": plan}


def _applied(rows: Iterator[dict]) -> Iterator[dict]:
    """Carry out the edits: every block's first row has them, then come its turns in order."""
    for (conv, _), block in groupby(rows, key=itemgetter("conv_id", "block")):
        head = next(block)
        state, place = head["entry"], head["place"]
        for edit in head["edits"]:
            row = next(block) if edit != "I" else {"turn": None, "role": "", "text": ""}
            if edit == "D":
                continue
            state = KEEPS[state][row["role"][0]] if edit == "K" else NEXT[state]
            yield {"conv_id": conv, "place": place, "turn": row["turn"], "role": row["role"] if edit == "K" else ROLES[state], "text": row["text"], "edit": edit}
            place += 1


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.floor(F.col("turn") / BLOCK).alias("block"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


def _fault(text: Column, repeated: Column) -> Column:
    filled = text.rlike(r"[^ \t\n\x0B\f\r]")
    return (F.when(~filled, "blank").when(repeated, "duplicate")
            .when(~text.rlike(r"[.!?][ \t\n\x0B\f\r]*\z"), "truncated"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Judge every conversation of `turns` (conv_id, turn, role, text) and find its cheapest repair.

    Returns per conversation: gaps (turn numbers missing between the lowest and the highest), blank, duplicate and
    truncated (turns by their first fault: no text; same role and text as an earlier turn; last character not one of . ! ?),
    illegal (neighbours whose roles can't follow each other), cost, audit (the edits' letters in order) and
    plan (the edits by block, for `repair_turns`).

    Turns are ordered by number, nulls first; turns with the same number by role and a digest of the text. A null
    text is empty, a null role is none. Rows with a null conv_id are one conversation. Other columns are ignored. A
    conversation may be of any length: its blocks are searched in different tasks, and only their results are joined in one.
    """
    rows = _turns(turns)
    key = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeats = (rows.groupBy("conv_id", "role", "digest").agg(F.min(key).alias("earliest"), F.count("*").alias("n")).where("n > 1")
               .select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "earliest"))
    judged = (rows.select("conv_id", "block", "turn", "role", "digest", _fault(F.col("text"), F.lit(False)).alias("fault"))
              .join(repeats, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")), "left"))
    later = F.coalesce(key > F.col("earliest"), F.lit(False)) & F.coalesce(F.col("fault") != "blank", F.lit(True))
    kind = turns.schema["conv_id"].dataType.simpleString()
    blocks = _streamed(
        judged.select("conv_id", "block", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"),
                      F.when(later, "duplicate").otherwise(F.col("fault")).alias("fault"))
        .repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "digest"), _blocks,
        f"conv_id {kind}, block long, part long, first string, last string, least long, most long, distinct long, illegal long, "
        "blank long, duplicate long, truncated long, ways array<struct<entry: int, end: int, cost: long, edits: string>>")
    return _streamed(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block", "part"), _chained,
                     f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                     "plan array<struct<block: long, entry: int, edits: string, place: long>>")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Carry out the plans of `plan_repairs` on the same turns.

    Returns the repaired conversations as rows: conv_id, place (from 0), turn (null if inserted), role, text and edit (I, K or R).
    """
    heads = plans.select("conv_id", F.inline("plan"))
    rows = _turns(turns).withColumns({"entry": F.lit(None).cast("int"), "edits": F.lit(None).cast("string"), "place": F.lit(None).cast("long")})
    both = rows.unionByName(heads, allowMissingColumns=True).withColumn("is_turn", F.col("edits").isNull())
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _streamed(both.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "is_turn", "turn", "role", "digest"), _applied,
                     f"conv_id {kind}, place long, turn long, role string, text string, edit string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`plan_repairs`, written to the shared folder, and `repair_turns` with it."""
    plans = cut_lineage(plan_repairs(turns))
    return plans, repair_turns(turns, plans)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation of `repair_turns`: its turns as role:text, joined by newlines. Returns (conv_id, sha256).

    A conversation is read in order by one task, a batch at a time; it is never held whole.
    """
    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, turns in groupby(rows, key=itemgetter("conv_id")):
            found = hashlib.sha256()
            for i, row in enumerate(turns):
                found.update(("\n" * (i > 0) + row["line"]).encode())
            yield {"conv_id": conv, "sha256": found.hexdigest()}

    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return _streamed(lines.repartition("conv_id").sortWithinPartitions("conv_id", "place"), digest,
                     f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
