"""Repairing the turn order of damaged conversations at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn.  Turns can be kept, given another role or
deleted, and empty turns inserted.  A Viterbi search over the last role finds
the cheapest edits.  One survivor for each last role is kept in a tree of
backpointers that counts the live children of every edit.  As soon as all
survivors share an ancestor, its edits are final and leave the tree, so a
conversation of any length streams through a task.

Edits of equal cost are compared as whole strings of their letters.  What
survivors share doesn't matter, and what differs stays ranked from turn to
turn, so no suffix has to be cut or read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import prepare_workers

#: Costs of the edits, and of a truncated turn that stays.
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Which state (last role's initial, "" at the start) an initial leads to.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Whatever follows one survivor can follow any other after one insertion and one deletion, so none that
#: costs more than that above the cheapest can win.
DETOUR = INSERT + DELETE
#: Rows handed over at once.
SENT_EDITS, SENT_REPORTS = 4096, 256


def _inserted(state: str) -> Iterator[tuple[str, str]]:
    """States after none, one and two insertions, with the edits' letters."""
    for letters in ("", "I", "II"):
        yield state, letters
        state = FOLLOWS[state][-1]


@lru_cache(maxsize=None)
def steps(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """The cheapest edits for one turn: (state before, state after, cost, letters), without those never needed."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    stays = TRUNCATED if fault == "truncated" else 0
    for start in FOLLOWS:
        for state, letters in _inserted(start):
            before = INSERT * len(letters)
            ways = [(state, before + DELETE, letters + "D")]
            if fault not in ("blank", "duplicate"):
                ways.append((FOLLOWS[state][-1], before + RELABEL + stays, letters + "R"))
                if initial and initial in FOLLOWS[state]:
                    ways.append((initial, before + stays, letters + "K"))
            for end, cost, edits in ways:
                best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))
    return [(*ends, *found) for ends, found in best.items()]


class Edit:
    """The edits around one turn: letters of insertions, then the turn's own letter."""

    __slots__ = ("parent", "children", "letters", "turn")

    def __init__(self, parent: Edit | None, letters: str, turn: tuple | None) -> None:
        self.parent, self.children, self.letters, self.turn = parent, [], letters, turn
        if parent is not None:
            parent.children.append(self)


class Repair:
    """Cheapest edits for turns that arrive one by one.

    ``add`` takes (role, text, fault) and returns the turns whose edits are now
    final, each as (letter, role, text); ``finish`` returns the others.
    """

    def __init__(self) -> None:
        self.root = Edit(None, "", None)
        #: By state: cost, rank among the survivors' edit strings, and last edit.
        self.survivors = {"": (0, 0, self.root)}
        self.state = ""
        self.cost = 0

    def _extend(self, turn: tuple | None, ways: list[tuple[str, str, int, str]]) -> None:
        best: dict[str, tuple] = {}
        for start, end, cost, letters in ways:
            if start in self.survivors:
                before, rank, edit = self.survivors[start]
                way = (before + cost, rank, letters)
                if end not in best or way < best[end][0]:
                    best[end] = (way, edit)
        least = min(way[0] for way, _ in best.values())
        order = sorted((end for end in best if best[end][0][0] <= least + DETOUR), key=lambda end: best[end][0][1:])
        old = [edit for _, _, edit in self.survivors.values()]
        self.survivors = {end: (best[end][0][0], rank, Edit(best[end][1], best[end][0][2], turn))
                          for rank, end in enumerate(order)}
        for edit in old:
            while not edit.children and edit.parent is not None:
                edit.parent.children.remove(edit)
                edit = edit.parent

    def _final(self) -> Iterator[tuple[str, str, str]]:
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            for letter in self.root.letters:
                role, text = (ROLES[FOLLOWS[self.state][-1]], "") if letter == "I" else self.root.turn[:2]
                if letter == "R":
                    role = ROLES[FOLLOWS[self.state][-1]]
                if letter != "D":
                    self.state = role[0]
                yield letter, role, text

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple[str, str, str]]:
        self._extend((role, text), steps(role[:1], fault))
        return self._final()

    def finish(self) -> Iterator[tuple[str, str, str]]:
        self._extend(None, [(start, "", INSERT * len(letters), letters) for start in FOLLOWS
                            for state, letters in _inserted(start) if state in FINAL])
        self.cost = self.survivors[""][0]
        return self._final()


def _turns(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[tuple]]:
    """The type of conversation ids, and all rows one by one."""
    first = next(batches, None)
    if first is None:
        return pa.null(), iter(())
    parts = (batch.slice(i, 1000) for batch in chain([first], batches) for i in range(0, len(batch), 1000))
    return first.schema.field("conv").type, chain.from_iterable(
        zip(*(column.to_pylist() for column in part.columns)) for part in parts)


def _batch(rows: list[tuple], kind: pa.DataType, *names: str) -> pa.RecordBatch:
    convs, *columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(convs, kind), *map(pa.array, columns)], ["conv", *names])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit."""
    kind, rows = _turns(batches)

    def edits() -> Iterator[tuple]:
        for conv, turns in groupby(rows, key=lambda row: row[0]):
            repair, positions = Repair(), count()
            for turn in turns:
                yield from ((conv, next(positions), *edit) for edit in repair.add(*turn[2:]))
            yield from ((conv, next(positions), *edit) for edit in repair.finish())

    edits = edits()
    while sent := list(islice(edits, SENT_EDITS)):
        yield _batch(sent, kind, "position", "edit", "role", "text")


class Digest:
    """The repaired turns as a hash of ``role:text`` lines, and the edits' letters."""

    def __init__(self) -> None:
        self.sha, self.letters, self.between = hashlib.sha256(), [], ""

    def add(self, edits: Iterator[tuple[str, str, str]]) -> None:
        for letter, role, text in edits:
            self.letters.append(letter)
            if letter != "D":
                self.sha.update(f"{self.between}{role}:{text}".encode())
                self.between = "\n"


def _report(turns: Iterator[tuple]) -> tuple:
    """What is wrong with one conversation, and its repair."""
    repair, digest = Repair(), Digest()
    faults, illegal, last = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, 0, None
    first_turn, last_turn, distinct = None, None, 0
    for _, turn, role, text, fault in turns:
        faults[fault] += 1
        illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
        last = role[:1]
        if turn is not None and turn != last_turn:
            first_turn, last_turn, distinct = turn if first_turn is None else first_turn, turn, distinct + 1
        digest.add(repair.add(role, text, fault))
    digest.add(repair.finish())
    gaps = last_turn - first_turn + 1 - distinct if distinct else 0
    return gaps, *list(faults.values())[:3], illegal, repair.cost, "".join(digest.letters), digest.sha.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation."""
    kind, rows = _turns(batches)
    reports = ((conv, *_report(turns)) for conv, turns in groupby(rows, key=lambda row: row[0]))
    while sent := list(islice(reports, SENT_REPORTS)):
        yield _batch(sent, kind, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def _repaired(turns: DataFrame, read: Callable, schema: str, conv_col: str, turn_col: str, role_col: str,
              text_col: str) -> DataFrame:
    """Find every turn's first fault, and hand each conversation's turns to ``read`` in order."""
    prepare_workers(turns.sparkSession)
    kind = turns.schema[conv_col].dataType.simpleString()
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Windows and the final order need each conversation in one partition, which one shuffle gives them all.
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return (turns.repartition("conv").withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text", F.col("fault").isNotNull())
            .mapInArrow(read, f"conv {kind}, {schema}").withColumnRenamed("conv", conv_col))


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The cheapest edits that put every conversation's roles in order, one row each.

    Returns the conversation, ``position`` (from 0), ``edit`` (K: kept, R:
    other role, D: deleted, I: inserted), ``role`` and ``text``; without the
    deleted turns that is the repaired conversation.  Turns are ordered by turn
    number, nulls first, then role and text.

    Blank turns and those that repeat an earlier role and text must go, and
    truncated ones (whose last character ends no sentence) cost 1 if they stay.
    Of edits with the same cost, the first in the order of their letters is
    taken.  Null roles and texts are empty.  A null conversation is one of its
    own, an empty table has no edits, and other columns are ignored.
    """
    return _repaired(turns, _edits, "position long, edit string, role string, text string", conv_col, turn_col, role_col, text_col)


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation, and a digest of its repair by ``repaired_turns``.

    Returns the conversation, ``gaps`` (turn numbers missing between its first
    and last), the number of ``blank``, ``duplicate`` and ``truncated`` turns
    (by their first fault), ``illegal`` (neighbours whose roles can't follow
    each other), the ``cost`` of the edits, ``audit`` (their letters) and
    ``repaired_sha256`` (over lines of role, colon and text).
    """
    return _repaired(turns, _reports, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                     "audit string, repaired_sha256 string", conv_col, turn_col, role_col, text_col)
