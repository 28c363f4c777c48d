"""Repairing the turn structure of conversations at the lowest cost.

A sound conversation has turns ``(system? (user assistant)+)?``.  Turns may be
kept, given another role or deleted, and empty turns inserted; each edit has a
price.  Equal consecutive turns, by role and fault, form runs.  What a turn
may do is a min-plus matrix over the four places in a sound conversation, so a
run costs its matrix to the power of its length, from remembered binary
powers.  The cheapest edits are then unrolled for the audit.

A first pass sees only roles, faults and hashes.  The second one applies the
edits to the texts as they stream by in order, so memory holds one letter for
each turn of a conversation but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SYSTEM, USER, ASSISTANT, OTHER = range(4)  # what a role begins with: s, u, a or anything else
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)  # a turn's first fault
REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 3, 4, 3, 3  # prices; keeping a turn is free
NEVER = 1 << 40
#: Places in a sound conversation: at its start, after the system turn, after a user's, after an assistant's.
START, TOLD, ASKED, ANSWERED = range(4)
#: The place after a turn of each role; an inserted or rerouted turn has the only role that fits.
AFTER = {(START, SYSTEM): TOLD, (START, USER): ASKED, (TOLD, USER): ASKED, (ASKED, ASSISTANT): ANSWERED,
         (ANSWERED, USER): ASKED}
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
Costs = tuple[int, int, int, int]  # from each place to a sound end


def _with_insertions(costs: np.ndarray) -> np.ndarray:
    """``costs`` (by place, and any further axis) if empty turns may come first."""
    for _ in range(3):
        costs = np.minimum(costs, INSERT + costs[list(NEXT)])
    return costs


END: Costs = tuple(_with_insertions(np.array([0, NEVER, NEVER, 0])).tolist())


@lru_cache(None)
def _choices(kind: int) -> list[list[tuple[str, int, int]]]:
    """For each place, the edits of a turn as letter, price and next place; letters in order."""
    role, fault = divmod(kind, 4)
    left = LEAVE_TRUNCATED if fault == TRUNCATED else 0
    choices = []
    for place in range(4):
        own = [("D", DELETE, place)]
        if fault not in (BLANK, DUPLICATE):
            if (place, role) in AFTER:
                own.append(("K", left, AFTER[place, role]))
            own.append(("R", REROLE + left, NEXT[place]))
        choices.append(own)
    return choices


@lru_cache(None)
def _power(kind: int, k: int) -> np.ndarray:
    """The min-plus matrix of ``2 ** k`` turns of one kind: the cost from each place to each."""
    if k:
        half = _power(kind, k - 1)
        return (half[:, :, None] + half[None]).min(1)
    matrix = np.full((4, 4), NEVER)
    for place, own in enumerate(_choices(kind)):
        for _, price, to in own:
            matrix[place, to] = min(matrix[place, to], price)
    return _with_insertions(matrix)


@lru_cache(1 << 16)
def _before(kind: int, k: int, costs: Costs) -> Costs:
    """The costs ahead of ``2 ** k`` turns of one kind."""
    return tuple(np.minimum((_power(kind, k) + np.array(costs)).min(1), NEVER).tolist())


def _unroll(kind: int, k: int, costs: Costs, place: int) -> tuple[str, int]:
    """The cheapest edits of ``2 ** k`` turns, least letters first, and the place they lead to."""
    if k > 10:
        return _halves(kind, k, costs, place)
    least = min(costs)  # only differences matter, so few cases differ
    return _unroll_short(kind, k, tuple(min(c - least, NEVER) for c in costs), place)


def _halves(kind: int, k: int, costs: Costs, place: int) -> tuple[str, int]:
    first, place = _unroll(kind, k - 1, _before(kind, k - 1, costs), place)
    second, place = _unroll(kind, k - 1, costs, place)
    return first + second, place


@lru_cache(1 << 14)
def _unroll_short(kind: int, k: int, costs: Costs, place: int) -> tuple[str, int]:
    if k:
        return _halves(kind, k, costs, place)
    ahead, letters = _before(kind, 0, costs), ""
    while True:
        delete, *others = _choices(kind)[place]
        insert = ("I", INSERT, NEXT[place])
        for letter, price, to in (delete, insert, *others):
            if price + (ahead if letter == "I" else costs)[to] == ahead[place]:
                letters, place = letters + letter, to
                break
        if letter != "I":
            return letters, place


@lru_cache(1 << 14)
def cheapest_edits(runs: tuple[tuple[int, int], ...]) -> tuple[int, str]:
    """The lowest cost and its edits for runs of (kind, length); a kind is ``4 * role + fault``.

    Edits are the letters D(elete), I(nsert), K(eep) and R(erole); of equally
    cheap ones the first in ASCII order are returned.
    """
    blocks = [(kind, k) for kind, n in runs for k in range(n.bit_length()) if n >> k & 1]
    costs = [END]
    for kind, k in reversed(blocks):
        costs.append(_before(kind, k, costs[-1]))
    letters, place = [], START
    for (kind, k), after in zip(blocks, costs[-2::-1]):
        some, place = _unroll(kind, k, after, place)
        letters.append(some)
    while END[place]:
        letters.append("I")
        place = NEXT[place]
    return costs[-1][START], "".join(letters)


class _Plan:
    """Counts and runs of one conversation while its turns come by."""

    def __init__(self) -> None:
        self.faults = np.zeros(4, np.int64)
        self.illegal = self.distinct = 0
        self.low = self.high = self.role = None
        self.runs: list[tuple[int, int]] = []

    def add(self, turns: np.ndarray, known: np.ndarray, kinds: np.ndarray) -> None:
        """Some more turns, in order; ``known`` tells which have a number."""
        roles, faults = kinds >> 2, kinds & 3
        self.faults += np.bincount(faults, minlength=4)
        before = roles[:-1] if self.role is None else np.r_[self.role, roles[:-1]]
        after = roles[len(roles) - len(before) :]
        fine = ((before == SYSTEM) & (after == USER)) | ((before == USER) & (after == ASSISTANT)) | (
            (before == ASSISTANT) & (after == USER))
        self.illegal += int(len(before) - fine.sum())
        self.role = int(roles[-1])
        numbers = turns[known]
        if len(numbers):
            self.distinct += int((np.diff(numbers) != 0).sum()) + (self.high != numbers[0])
            self.low = int(numbers[0]) if self.low is None else self.low
            self.high = int(numbers[-1])
        starts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]])
        runs = list(zip(kinds[starts].tolist(), np.diff(np.r_[starts, len(kinds)]).tolist()))
        if self.runs and self.runs[-1][0] == runs[0][0]:
            kind, n = self.runs.pop()
            runs[0] = (kind, n + runs[0][1])
        self.runs += runs

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return gaps, *self.faults[1:].tolist(), self.illegal, *cheapest_edits(tuple(self.runs))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation; turns come sorted by conversation and in order."""
    name, plan = None, _Plan()  # the conversation that the last batch ended in

    def table(names: list[pa.Array], rows: list[tuple]) -> pa.RecordBatch:
        *counts, audits = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(names), *(pa.array(c, pa.int64()) for c in counts), pa.array(audits, pa.string())],
            ["conversation", *COUNTS, "audit"])

    for batch in batches:
        if not len(batch):
            continue
        ids, numbers = batch.column(0), batch.column(1)
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
        none = ids.is_null().to_numpy(zero_copy_only=False)
        new = np.flatnonzero(np.r_[True, ~(same | (none[1:] & none[:-1]))]).tolist()
        known = numbers.is_valid().to_numpy(zero_copy_only=False)
        turns = pc.fill_null(numbers, 0).to_numpy(zero_copy_only=False)
        kinds = batch.column(2).to_numpy(zero_copy_only=False)
        names, rows = [], []
        for low, high in zip(new, [*new[1:], len(batch)]):
            own = ids[low : low + 1]
            if name is not None and not own.equals(name):
                names.append(name)
                rows.append(plan.row())
                plan = _Plan()
            name = own
            plan.add(turns[low:high], known[low:high], kinds[low:high])
        if rows:
            yield table(names, rows)
    if name is not None:
        yield table([name], [plan.row()])


class _Editor:
    """Applies the edits of one conversation to its turns, in order."""

    def __init__(self, audit: str):
        self.letters, self.place = iter(audit), START

    def _fitting(self) -> str:
        self.place = NEXT[self.place]
        return "user" if self.place == ASKED else "assistant"

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """What becomes of the next turn: edit, role and text of it and of those inserted before it."""
        for letter in self.letters:
            if letter == "I":
                yield letter, self._fitting(), ""
                continue
            if letter == "R":
                yield letter, self._fitting(), text
            elif letter == "K":
                self.place = AFTER[self.place, "sua".index(role[0])]
                yield letter, role, text
            return

    def rest(self) -> Iterator[tuple[str, str, str]]:
        """The turns inserted after the last one."""
        for letter in self.letters:
            yield letter, self._fitting(), ""


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, list[tuple[str, str, str]]]]:
    """For each conversation its plan, as a tuple, and then its repaired turns, a few at a time, with None."""
    editor = None
    for batch in batches:
        *plan, roles, texts = (c.to_pylist() for c in batch.columns)
        for row, role, text in zip(zip(*plan), roles, texts):
            if row[-1] is None:
                yield None, list(editor.turn(role, text))
                continue
            if editor:
                yield None, list(editor.rest())
            editor = _Editor(row[-1])
            yield row, []
    if editor:
        yield None, list(editor.rest())


def _turn_rows(id_type: pa.DataType, lot: int = 4 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, place, rows, size = None, 0, [], 0

        def table() -> pa.RecordBatch:
            names, *others = zip(*rows)
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(names, id_type), *map(pa.array, others, kinds)],
                                              ["conversation", "place", "edit", "role", "text"])

        for plan, turns in _edited(batches):
            if plan:
                name, place = plan[0], 0
            for turn in turns:
                rows.append((name, place, *turn))
                place += 1
                size += 50 + len(turn[2])
            if size > lot:
                yield table()
                rows, size = [], 0
        if rows:
            yield table()
    return run


def _digests(id_type: pa.DataType, lot: int = 10_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[list] = []  # the last one is still growing

        def table(rows: list[list]) -> pa.RecordBatch:
            names, *counts, audits, digests = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, id_type), *(pa.array(c, pa.int64()) for c in counts), pa.array(audits, pa.string()),
                 pa.array([d.hexdigest() for d in digests], pa.string())],
                ["conversation", *COUNTS, "audit", "repaired_sha256"])

        for plan, turns in _edited(batches):
            if plan:
                if len(done) >= lot:
                    yield table(done)
                    done = []
                done.append([*plan, hashlib.sha256()])
                between = ""
            for _, role, text in turns:
                done[-1][-1].update(f"{between}{role}:{text}".encode())
                between = "\n"
        if done:
            yield table(done)
    return run


def _planned(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, str]:
    """The plan of each conversation followed by its turns, in order; and the type of the ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
                        role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("key1"),
                        F.hash(role, text).alias("key2"))
    order = [F.col("turn").asc_nulls_first(), "key1", "key2"]
    initial = F.substring("role", 1, 1)
    start = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), TRUNCATED).otherwise(SOUND))
    copies = Window.partitionBy("conversation", "key1", "key2").orderBy(F.col("turn").asc_nulls_first())
    seen = (rows.select("conversation", "turn", "key1", "key2", start.alias("start"), fault.alias("fault"))
            .repartition("conversation").withColumn("copy", F.row_number().over(copies)))
    kind = 4 * F.col("start") + F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    id_type = rows.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    plans = seen.sortWithinPartitions("conversation", *order, "copy").select(
        "conversation", "turn", kind.cast("int").alias("kind")).mapInArrow(
        _plan, f"conversation {id_type}, {counts}, audit string")
    both = plans.unionByName(rows, allowMissingColumns=True).repartition("conversation")
    return both.sortWithinPartitions("conversation", F.col("audit").isNull(), *order).select(
        "conversation", *COUNTS, "audit", "role", "text"), id_type


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The turns of every conversation after the cheapest repair.

    Returns ``conversation, place, edit, role, text``: places count from 0,
    ``edit`` is K for a kept turn, R for one whose role was changed and I for
    an inserted one.  A turn without text, or whose role and text came before,
    is always deleted.  A null role or text counts as empty, and a role that
    begins with none of s, u and a can't be kept.  Turns without a number come
    first; turns of one number follow each other in a fixed order.  Rows
    without a conversation id are one conversation.  Other columns are ignored.
    """
    rows, id_type = _planned(turns, id_col, turn_col, role_col, text_col)
    return rows.mapInArrow(_turn_rows(to_arrow_type(rows.schema["conversation"].dataType)),
                           f"conversation {id_type}, place bigint, edit string, role string, text string")


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation, and a digest of its cheapest repair.

    Returns a row per conversation: ``conversation``; ``gaps``, numbers
    missing between the lowest and highest turn; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal``, neighbours whose
    roles don't follow each other; ``cost`` and ``audit`` of the repair (see
    ``cheapest_edits``); and ``repaired_sha256`` of its ``role:text`` lines.
    Odd rows are treated as in ``repair_conversations``.
    """
    rows, id_type = _planned(turns, id_col, turn_col, role_col, text_col)
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return rows.mapInArrow(_digests(to_arrow_type(rows.schema["conversation"].dataType)),
                           f"conversation {id_type}, {counts}, audit string, repaired_sha256 string")
