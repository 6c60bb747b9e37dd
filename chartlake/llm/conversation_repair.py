"""Repairs the order of turns in conversations at the least cost.

A repaired conversation has at most one system turn, which comes first, and then
pairs of user and assistant turns. Turns may be kept, renamed, deleted or inserted.
What an edit costs depends only on the turn's role, its fault and the state that the
turns before it leave, so a turn is a 4 x 4 matrix of least costs between states.
Equal turns in a row form a run, and a run of n takes log2(n) products with cached
powers of its matrix. Edits are then chosen from the first turn on.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
#: What a conversation holds so far: nothing, its system turn, or turns up to a user's or an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state after an inserted or renamed turn, which is always the one that fits.
FITTING = (USER, USER, ASSISTANT, USER)
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What it costs to end in each state: open pairs are completed.
END = (0, 2 * INSERT, INSERT, 0)

Turn = tuple[str, str | None]  # initial of the role, and the fault
Costs = tuple[float, ...]  # for each state


def _edits(turn: Turn, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in ASCII order, their costs and the states after them."""
    role, fault = turn
    edits = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault else 0
        if state in KEPT.get(role, {}):
            edits.append(("K", more, KEPT[role][state]))
        edits.append(("R", RENAME + more, FITTING[state]))
    return edits


@cache
def _power(turn: Turn, exponent: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2 ** exponent equal turns."""
    if exponent:
        half = _power(turn, exponent - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    least = [[float("inf")] * 4 for _ in STATES]
    for start in STATES:
        state = start
        for inserted in range(3):
            for _, cost, after in _edits(turn, state):
                least[start][after] = min(least[start][after], inserted * INSERT + cost)
            state = FITTING[state]
    return tuple(map(tuple, least))


@lru_cache(1 << 16)
def costs_before(turn: Turn, n: int, after: Costs) -> Costs:
    """Least costs to the end before n equal turns, given those after them. Only differences matter, so the least is 0."""
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            after = tuple(min(c + a for c, a in zip(row, after, strict=True)) for row in _power(turn, exponent))
    return tuple(c - min(after) for c in after)


@lru_cache(1 << 16)
def _choose(turn: Turn, state: int, after: Costs) -> tuple[str, int]:
    """The ASCII-least edits of one turn that lie on a cheapest way, and the state after them."""
    cost = lambda s: min([c + after[t] for _, c, t in _edits(turn, s)] + [INSERT + c + after[t] for _, c, t in _edits(turn, FITTING[s])])
    done = ""
    while True:
        least = cost(state)
        ways = [(edit, c + after[s], s) for edit, c, s in _edits(turn, state)] + [("I", INSERT + cost(FITTING[state]), FITTING[state])]
        edit, _, state = min(w for w in ways if w[1] == least)
        done += edit
        if edit != "I":
            return done, state


def _unroll(turn: Turn, n: int, state: int, after: Costs, done: list[str]) -> int:
    """Adds the edits of n equal turns to ``done`` and returns the state after them."""
    if n == 1:
        edits, state = _choose(turn, state, after)
        done.append(edits)
        return state
    first = 1 << ((n - 1).bit_length() - 1)
    state = _unroll(turn, first, state, costs_before(turn, n - first, after), done)
    return _unroll(turn, n - first, state, after, done)


def cheapest_edits(runs: list[tuple[Turn, int]]) -> str:
    """One letter for each edit: Delete, Insert, Keep or Rename. Of equally cheap ones, the ASCII-least."""
    after = [END]
    for turn, n in reversed(runs):
        after.append(costs_before(turn, n, after[-1]))
    state, done = NOTHING, []
    for (turn, n), costs in zip(runs, after[-2::-1], strict=True):
        state = _unroll(turn, n, state, costs, done)
    return "".join(done) + {SYSTEM: "II", USER: "I"}.get(state, "")


class _Conversation:
    """The turns of one conversation: their runs in memory, their texts in a temporary file beyond ``memory`` bytes."""

    def __init__(self, memory: int):
        self.memory, self.runs, self.parts, self.size, self.file = memory, [], [], 0, None

    def add(self, part: pa.RecordBatch) -> None:
        roles, faults = part["role"].to_pylist(), part["fault"].to_pylist()
        for turn, same in groupby(zip((r[:1] for r in roles), faults, strict=True)):
            n = sum(1 for _ in same)
            if self.runs and self.runs[-1][0] == turn:
                n += self.runs.pop()[1]
            self.runs.append((turn, n))
        self.parts.append(part)
        self.size += part.nbytes
        if self.size > self.memory:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, part.schema)
            for p in self.parts:
                self.writer.write_batch(p)
            self.parts, self.size = [], 0

    def turns(self) -> Iterator[dict]:
        if self.file is not None:
            self.writer.close()
            self.file.seek(0)
            for part in pa.ipc.open_stream(self.file):
                yield from part.to_pylist()
            self.file.close()
        for part in self.parts:
            yield from part.to_pylist()

    def repaired(self) -> Iterator[tuple]:
        edits, state, at = cheapest_edits(self.runs), NOTHING, 0
        inserted = lambda: ("I", None, None, None, "user" if FITTING[state] == USER else "assistant", "")
        for t in self.turns():
            while edits[at] == "I":
                yield inserted()
                state, at = FITTING[state], at + 1
            edit, role, text = edits[at], t["role"], t["text"]
            if edit == "D":
                role = text = None
            elif edit == "K":
                state = KEPT[role[:1]][state]
            else:
                state = FITTING[state]
                role = "user" if state == USER else "assistant"
            yield edit, t["turn"], t["fault"], t["role"], role, text
            at += 1
        for _ in edits[at:]:
            yield inserted()
            state = FITTING[state]


def repair_turns(turns: DataFrame, memory: int = 64 << 20) -> DataFrame:
    """Every turn (``conv_id``, ``turn``, ``role``, ``text``) with its edit, and the inserted turns.

    Turns stand in the order of ``turn``, nulls first, then of role and text; a null
    role or text counts as ''. The first fault of a turn counts: ``blank``, ``duplicate``
    (role and text stood earlier) or ``truncated`` (doesn't end in . ! or ?). Blank and
    duplicate turns are deleted. Returns conv_id, edit (D, I, K or R), turn, fault,
    old_role (null if inserted), and role and text after the repair (null if deleted).
    Rows without a conversation form one of their own; an empty table gives no rows;
    other columns are left out.

    The rows of a conversation stand together and in order in one partition, and
    :func:`summarise_repairs` relies on that. Spark sorts them on disk, and a task holds
    a conversation's texts up to ``memory`` bytes, so a very long one needs time but
    little memory; only its letters, one for each edit, are held whole."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    ordered = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", "copy"
    ).drop("copy")
    names = ["edit", "turn", "fault", "old_role", "role", "text"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, owners, size, kind = [], [], 0, None

        def take() -> pa.RecordBatch:
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(owners, kind), *columns], ["conv_id", *names])

        for owner, conversation in _conversations(batches, memory):
            kind = conversation.kind
            for row in conversation.repaired():
                found.append(row)
                owners.append(owner)
                size += 50 + len(row[-1] or "")
                if size > 4 << 20:
                    yield take()
                    found, owners, size = [], [], 0
        if found:
            yield take()

    of_key = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repair, f"conv_id {of_key}, edit string, turn long, fault string, old_role string, role string, text string")


def _conversations(batches: Iterator[pa.RecordBatch], memory: int) -> Iterator[tuple[object, _Conversation]]:
    current = owner = None
    for batch in batches:
        at = 0
        for conv_id, same in groupby(batch["conv_id"].to_pylist()):
            n = sum(1 for _ in same)
            if current is None or conv_id != owner:
                if current is not None:
                    yield owner, current
                current, owner = _Conversation(memory), conv_id
                current.kind = batch["conv_id"].type
            current.add(batch.slice(at, n))
            at += n
    if current is not None:
        yield owner, current


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`, read in one pass.

    ``gaps`` counts the numbers missing between its least and greatest turn; ``blank``,
    ``duplicate`` and ``truncated`` its faults; ``illegal`` the neighbours whose roles
    don't follow each other; ``cost`` and ``audit`` are those of the edits, and
    ``repaired_sha256`` is the hash of all repaired turns as lines of role:text."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        rows = (row for batch in chain([head], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done, key = [], head["conv_id"].type
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            faults, illegal, cost, audit, lines = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, [], hashlib.sha256()
            first = last = before = None
            distinct, empty = 0, True
            for _, edit, turn, fault, old_role, role, text in own:
                audit.append(edit)
                cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if fault:
                    faults[fault] += 1
                if edit != "I":
                    illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1]
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                if edit != "D":
                    lines.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            gaps = last - first + 1 - distinct if distinct else 0
            done.append((conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), lines.hexdigest()))
            if len(done) == 10_000:
                yield batch_of(done, key)
                done = []
        if done:
            yield batch_of(done, key)

    def batch_of(done: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        kinds = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    of_key = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(summarise, f"conv_id {of_key}, " + ", ".join(f"{c} long" for c in names[1:7]) + ", audit string, repaired_sha256 string")
