"""Repairs conversations whose turns don't alternate as a chat model needs them.

A repaired conversation is empty, or has an optional system turn and then turns of
user and assistant by turns, ending with the assistant. Each turn is kept, given
the other role or deleted, and empty turns can be put in between. The cheapest edits
are found by branch and bound:

* The search goes depth first over an explicit stack, the most promising edit first.
* The turns still to come have a lower bound: what each needs by itself, and one
  repair for every two neighbours that can't follow each other.
* The best edits found so far, as (cost, edits), cut off whatever can't beat them.
* At every place between turns and for every role expected next, a table keeps the
  best way there. Worse ways to the same place end.

The search ends when no branch is left, which proves the edits cheapest. Long
conversations are searched in spans of ``SPAN`` turns. Only the best way to each
state at a span's end goes on, so the time grows with the number of turns.

Turns are taken in the order of their number, those without one first, and of
role and the text's digest where numbers tie. A null role or text counts as one space. A
repeated row is a turn said twice. A conversation's edits are one text with a letter
for each turn. The turns' own texts are never gathered: they meet their edits row by
row, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_SHORT_COST = 2, 3, 2, 1
SPAN = 16

#: Where a conversation stands: nothing yet, after the system's turn, the user's, the assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after a turn that must be the user's or the assistant's.
_NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The state after keeping a turn by its role's initial.
_KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_FOLLOWS = {"su", "ua", "au"}

#: A turn to the search: its role's initial, whether it must go, and whether it is cut short.
Turn = tuple[str, bool, bool]
#: The price of edits and the edits, a letter each. The smaller pair is the better.
Edits = tuple[int, str]


def _bounds(turns: Sequence[Turn]) -> list[int]:
    """For each place, what the turns from there on cost at least."""
    alone = [0] * (len(turns) + 1)
    clashes = [0] * (len(turns) + 1)
    after, after_clashes = "", 0
    for k in range(len(turns) - 1, -1, -1):
        initial, must_go, cut_short = turns[k]
        alone[k], clashes[k] = alone[k + 1], clashes[k + 1]
        if must_go:
            alone[k] += DELETE_COST
            continue
        alone[k] += CUT_SHORT_COST * cut_short + REROLE_COST * (initial not in ("s", "u", "a"))
        before = clashes[k]
        # Each repair is counted once, so clashing pairs must not share a turn.
        if after and initial in ("s", "u", "a") and initial + after not in _FOLLOWS:
            clashes[k] = max(before, after_clashes + 1)
        after, after_clashes = (initial if initial in ("s", "u", "a") else ""), before
    return [a + REROLE_COST * c for a, c in zip(alone, clashes)]


def search(turns: Sequence[Turn], start: int, ends: tuple[int, ...]) -> Edits | None:
    """The cheapest edits of ``turns`` that lead from state ``start`` to one of
    ``ends``. Of equally cheap ones, those that sort first."""
    bounds, best = _bounds(turns), None
    reached: dict[tuple[int, int], Edits] = {(0, start): (0, "")}
    stack = [(0, start, 0, "")]
    while stack:
        place, state, cost, edits = stack.pop()
        if reached[place, state] < (cost, edits):
            continue
        if place == len(turns) and state in ends and (best is None or (cost, edits) < best):
            best = cost, edits
        ways = [(place, _NEXT[state], cost + INSERT_COST, INSERT)]
        if place < len(turns):
            initial, must_go, cut_short = turns[place]
            ways.append((place + 1, state, cost + DELETE_COST, DELETE))
            if not must_go:
                stays = cost + CUT_SHORT_COST * cut_short
                ways.append((place + 1, _NEXT[state], stays + REROLE_COST, REROLE))
                if kept := _KEPT.get((state, initial)):
                    ways.append((place + 1, kept, stays, KEEP))
        ahead = []
        for at, then, paid, letter in ways:
            way, least = (paid, edits + letter), paid + bounds[at]
            if best is not None and (least, way[1]) > (best[0], best[1][: len(way[1])]):
                continue
            if (at, then) not in reached or way < reached[at, then]:
                reached[at, then] = way
                ahead.append((least, letter, (at, then, *way)))
        stack.extend(way for *_, way in sorted(ahead, reverse=True))
    return best


def cheapest_edits(turns: Sequence[Turn]) -> Edits:
    """The cheapest edits of a whole conversation."""
    ways: dict[int, Edits] = {EMPTY: (0, "")}
    for at in range(0, max(len(turns), 1), SPAN):
        span, last = turns[at : at + SPAN], at + SPAN >= len(turns)
        onward: dict[int, Edits] = {}
        for ends in [(EMPTY, ASSISTANT)] if last else [(end,) for end in _NEXT]:
            found = [
                (cost + more[0], edits + more[1]) for start, (cost, edits) in ways.items() if (more := search(span, start, ends)) is not None
            ]
            if found:
                onward[ends[-1]] = min(found)
        ways = onward
    return ways[ASSISTANT]


def _judge(conversations: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation its faults, its cheapest edits and, for each turn that they leave, what becomes of it."""
    for batch in conversations:
        out = []
        for said in batch["said"].to_pylist():
            seen: set[tuple[str, bytes]] = set()
            turns: list[Turn] = []
            rows: list[dict] = []
            blank = duplicate = truncated = illegal = 0
            for row in said:
                for _ in range(row["copies"]):
                    key, is_blank = (row["role"], row["digest"]), not row["last"]
                    repeated = not is_blank and key in seen
                    cut_short = not is_blank and not repeated and row["last"] not in (".", "!", "?")
                    blank, duplicate, truncated = blank + is_blank, duplicate + repeated, truncated + cut_short
                    illegal += bool(turns) and turns[-1][0] + row["role"][:1] not in _FOLLOWS
                    turns.append((row["role"][:1], is_blank or repeated, cut_short))
                    rows.append(row)
                    seen.add(key)
            cost, edits = cheapest_edits(turns)
            numbers = {row["turn"] for row in said} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            steps, state, source = [], EMPTY, iter(rows)
            for edit in edits:
                row = next(source) if edit != INSERT else {"turn": None, "role": None, "digest": None}
                if edit == DELETE:
                    continue
                state = _KEPT[state, row["role"][:1]] if edit == KEEP else _NEXT[state]
                role = row["role"] if edit == KEEP else _ROLES[state]
                steps.append({"edit": edit, "role": role, "turn": row["turn"], "said_by": row["role"], "digest": row["digest"]})
            out.append({"gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": cost, "audit": edits, "steps": steps})
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *(pa.array([r[f.name] for r in out], f.type) for f in _FOUND)], ["conv_id", *(f.name for f in _FOUND)])


_STEP = pa.struct([("edit", pa.string()), ("role", pa.string()), ("turn", pa.int64()), ("said_by", pa.string()), ("digest", pa.binary())])
_FOUND = [
    *(pa.field(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    pa.field("audit", pa.string()),
    pa.field("steps", pa.list_(_STEP)),
]
_FOUND_TYPE = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "steps array<struct<edit:string,role:string,turn:long,said_by:string,digest:binary>>"
)
#: White space, as Spark trims it and as it parts words.
_SPACE = " \t\n\x0b\f\r"


def _lines(turns: DataFrame) -> DataFrame:
    """``line``, what tells a turn from all different ones, and its ``text``."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
    return rows.select(F.struct("conv_id", "turn", "role", F.unhex(F.sha2("text", 256)).alias("digest")).alias("line"), "text")


def find_edits(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): its missing turn numbers (``gaps``), its ``blank``, ``duplicate``
    and ``truncated`` turns, its ``illegal`` neighbours, the ``cost`` of the
    cheapest edits, the edits (``audit``: K keeps, R gives the other role, D
    deletes, I inserts) and the ``steps`` that ``repaired_turns`` reads."""
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)).alias("last")
    said = _lines(turns).groupBy("line", last).agg(F.count(F.lit(1)).alias("copies"))
    turn = F.struct("line.turn", "line.role", "line.digest", "copies", "last")
    return said.groupBy("line.conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said")).mapInArrow(_judge, _FOUND_TYPE)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the turns that the edits leave, in
    order of ``place``. An inserted turn has an empty text."""
    steps = edits.select("conv_id", F.posexplode("steps").alias("place", "step"))
    line = F.struct("conv_id", "step.turn", F.col("step.said_by").alias("role"), "step.digest").alias("line")
    texts = _lines(turns).groupBy("line").agg(F.first("text").alias("text"))
    left = steps.select("conv_id", "place", "step.edit", "step.role", line).join(texts, "line", "left")
    return left.select("conv_id", "place", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation's lines, which come in order."""
    open_key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if open_key != (conversation,):
                if open_key:
                    done.append((*open_key, digest.hexdigest()))
                open_key, digest = (conversation,), hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
    if open_key:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array(open_key, pa.int64()), "sha256": [digest.hexdigest()]})


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the turns of ``repaired_turns``, written as lines of
    ``role:text``. One task reads a conversation from start to end, since a digest
    can't be put together from parts, but holds only a batch of it at a time."""
    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line").mapInArrow(_digests, "conv_id long, sha256 string")
