"""Repairs the order of roles in conversations with the fewest, cheapest edits.

A conversation is right if it is empty or holds, after an optional first ``system`` turn, pairs of
``user`` and ``assistant`` turns. Its turns are taken in order, and each is kept (free), given the role
user or assistant, or deleted; empty turns can be inserted anywhere. Blank turns and repeats
have to go; a turn that breaks off can stay at a price.

This is a shortest path through a lattice whose nodes say how many turns are done and which roles the
result ends with. It is found by auction. Every node has a price, at first 0 and never more than what is left
to pay from there. A path starts at a node, extends along the arc that is cheapest by cost
plus price, and where the path's last node is too cheap, its price rises to that sum and the path is taken back by
one node. When the path reaches a node whose price is final, all prices on it are too. Nodes take
turns as the start, from the last turn to the first. At the end, an arc whose cost is just the fall in
price lies on a cheapest way, and following these arcs by the first letter gives the edits.

A conversation is read in order by one task, which holds a byte or so for each of its turns and no
text. Equal turn numbers are ordered by role and text, missing ones come first. Missing roles and texts count as one
space, and a missing ``conv_id`` names a conversation too. Roles are told apart by their first letter. Other columns are
ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

ROLES = ("system", "user", "assistant")
FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Roles so far: none, system only, up to a user turn, up to an assistant turn. Next of each after s, u and a.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ((SYSTEM, USER, None), (None, USER, None), (None, None, ASSISTANT), (None, USER, None))
FAR = 1 << 20


def _arcs(turn: int, state: int) -> list[tuple[str, int, bool, int, int | None]]:
    """Edits from a node: letter, cost, whether the turn is used up, the state after it and the role written (None: its own)."""
    role, fault = divmod(turn, 4)
    arcs = [("D", DELETE, True, state, None)]
    for given, after in enumerate(FOLLOWS[state]):
        if after is None:
            continue
        if given:
            arcs.append(("I", INSERT, False, after, given))
        if fault not in (1, 2):
            late = TRUNCATED if fault == 3 else 0
            if given == role:
                arcs.append(("K", KEEP + late, True, after, None))
            elif given:
                arcs.append(("R", REROLE + late, True, after, given))
    return sorted(arcs)


@lru_cache(maxsize=None)
def final_prices(turn: int, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """What is left to pay before a turn, for each state; ``ahead`` has the same after it."""
    price, final = [0] * 4, [False] * 4
    for start in range(4):
        path = [start]
        while not final[start]:
            node = path[-1]
            cost, stays, after = min((c + (ahead[s] if used else price[s]), not used, s)
                                     for _, c, used, s, _ in _arcs(turn, node))
            if price[node] < cost:  # contract
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            elif not stays or final[after]:  # what is left to pay is known there
                for node in path:
                    final[node] = True
            else:  # extend
                path.append(after)
    return tuple(price)


@lru_cache(maxsize=None)
def first_edit(turn: int, state: int, ahead: tuple[int, ...]) -> tuple[str, bool, int, int | None]:
    """The first letter among the arcs of a node that lie on a cheapest way."""
    here = final_prices(turn, ahead)
    return next((letter, used, after, given) for letter, cost, used, after, given in _arcs(turn, state)
                if here[state] == cost + (ahead if used else here)[after])


#: A last, virtual turn that can't be used up stands for the end: only insertions lead to a right conversation.
END = (0, 2 * INSERT, INSERT, 0)
END_EDITS = {SYSTEM: ("I", USER, 1), USER: ("I", ASSISTANT, 2)}


def cheapest_edits(turns: bytes) -> tuple[int, Iterator[tuple[str, bool, int | None]]]:
    """Cost of a repair, and its edits in order: letter, whether it uses up a turn, and the role it gives.

    A turn is ``4 * role + fault``, with roles numbered as in ROLES (3: any other) and faults as in FAULTS from 1.
    Prices are kept relative to the least of their turn, so that few different ones occur.
    """
    ahead, cost, prices = END, 0, []
    for turn in reversed(turns):
        prices.append(ahead)
        found = final_prices(turn, ahead)
        least = min(found)
        cost += least
        ahead = tuple(p - least for p in found)

    def edits() -> Iterator[tuple[str, bool, int | None]]:
        state = NOTHING
        for turn, after in zip(turns, reversed(prices)):
            used = False
            while not used:
                letter, used, state, role = first_edit(turn, state, after)
                yield letter, used, role
        while state in END_EDITS:
            letter, state, role = END_EDITS[state]
            yield letter, False, role

    return cost + ahead[NOTHING], edits()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text``, with the place of each turn from 1 (``place``) and its first fault."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    shown = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    fault = (F.when(shown == "", 1).when(F.col("copy") > 1, 2)
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    # Clustered by conversation alone, rows are shuffled once for both windows.
    return (rows.repartition(F.col("conv_id")).withColumn("copy", F.row_number().over(same))
            .withColumn("place", F.row_number().over(order)).withColumn("fault", fault).drop("copy"))


class _Conversation:
    """What a task remembers of a conversation while it reads its turns."""

    def __init__(self, key):
        self.key, self.turns, self.first, self.last, self.numbers = key, bytearray(), None, None, 0

    def add(self, turns: bytes, numbers: np.ndarray) -> None:
        self.turns += turns
        if len(numbers):
            self.numbers += int(np.count_nonzero(np.diff(numbers))) + (self.last != numbers[0])
            self.first = int(numbers[0]) if self.first is None else self.first
            self.last = int(numbers[-1])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    """Conversations from rows of ``conv_id``, ``turn`` and ``code`` in order."""
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0)
        ids, missing = keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(ids) != 0) | (np.diff(missing.astype(np.int8)) != 0)) + 1
        numbers, numbered = batch.column(1).fill_null(0).to_numpy(), batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        codes = batch.column(2).to_numpy().astype(np.uint8)
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            key = None if missing[i] else int(ids[i])
            if current is None or current.key != key:
                if current is not None:
                    yield current
                current = _Conversation(key)
            current.add(codes[i:j].tobytes(), numbers[i:j][numbered[i:j]])
    if current is not None:
        yield current


#: Edits of a long conversation are passed on in parts of this many.
EDITS_AT_ONCE = 10_000


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """Edits of every conversation, in parts of up to 10,000, from the rows of :func:`numbered_turns`.

    Columns: ``conv_id``; ``part`` from 0; ``letters``, the edits' first letters; ``places``, the turn that each edit uses
    up, or null if it is inserted; ``roles``, the role that it gives, or null if the turn keeps its own. In part 0 also
    the numbers ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (faults), ``illegal``
    (neighbours whose roles can't follow each other) and the repair's ``cost``.
    """
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    numbers = ("gaps", *FAULTS, "illegal", "cost")
    schema = ("conv_id bigint, part int, letters string, places array<int>, roles array<string>, "
              + ", ".join(f"{n} bigint" for n in numbers))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.string()),
                 pa.array(columns[3], pa.list_(pa.int32())), pa.array(columns[4], pa.list_(pa.string())),
                 *(pa.array(c, pa.int64()) for c in columns[5:])],
                ["conv_id", "part", "letters", "places", "roles", *numbers])

        size = 0
        for one in _conversations(batches):
            turns = np.frombuffer(bytes(one.turns), np.uint8)
            roles, faults = turns // 4, turns % 4
            follows = ((roles[1:] == 1) & ((roles[:-1] == 0) | (roles[:-1] == 2))) | ((roles[1:] == 2) & (roles[:-1] == 1))
            gaps = one.last - one.first + 1 - one.numbers if one.numbers else 0
            cost, edits = cheapest_edits(bytes(one.turns))
            counts = [gaps, *(int(np.count_nonzero(faults == f)) for f in (1, 2, 3)), int(np.count_nonzero(~follows)), cost]
            place, part, letters, places, given = 0, 0, [], [], []
            for letter, used, role in edits:
                place += used
                letters.append(letter)
                places.append(place if used else None)
                given.append(None if role is None else ROLES[role])
                if len(letters) == EDITS_AT_ONCE:
                    rows.append((one.key, part, "".join(letters), places, given, *(counts if part == 0 else [None] * 6)))
                    part, letters, places, given, size = part + 1, [], [], [], size + EDITS_AT_ONCE
                    if size > 10 * EDITS_AT_ONCE:
                        yield flush()
                        size = 0
            if letters or part == 0:
                rows.append((one.key, part, "".join(letters), places, given, *(counts if part == 0 else [None] * 6)))
                size += len(letters) + 1
            if size > 10 * EDITS_AT_ONCE:
                yield flush()
                size = 0
        if rows:
            yield flush()

    return (numbered.select("conv_id", F.col("turn").cast("long"), (role * 4 + F.col("fault")).cast("int").alias("code"), "place")
            .sortWithinPartitions("conv_id", "place").mapInArrow(plan, schema))


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``position`` from 1, ``edit``, ``role`` and ``text``."""
    edits = plans.select(
        F.col("conv_id").alias("conversation"), "part",
        F.posexplode(F.arrays_zip(F.split("letters", "").alias("edit"), "places", F.col("roles").alias("given"))).alias("at", "e"))
    edits = edits.select("conversation", (F.col("part").cast("long") * EDITS_AT_ONCE + F.col("at") + 1).alias("position"),
                         "e.edit", "e.given", F.col("e.places").alias("used")).where("edit != 'D'")
    own = numbered.select("conv_id", "place", "role", "text")
    found = edits.join(own, F.col("conversation").eqNullSafe(F.col("conv_id")) & (F.col("used") == F.col("place")), "left")
    return found.select(F.col("conversation").alias("conv_id"), "position", "edit",
                        F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines in order of ``position``; a line is held at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums, current = [], [], None
        for batch in batches:
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if current is None or key != keys[-1]:
                    if current is not None:
                        sums.append(current.hexdigest())
                    keys.append(key)
                    current = hashlib.sha256()
                else:
                    current.update(b"\n")
                current.update(line.encode())
        if current is not None:
            sums.append(current.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sums, pa.string())], ["conv_id", "sha256"])

    return (turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "position").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").select("conv_id", "line").mapInArrow(digest, "conv_id bigint, sha256 string"))
