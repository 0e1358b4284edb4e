"""Repairs the turn structure of chat conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns by turns.
Turns can be kept, deleted, given another role, or inserted. Every choice of edits is a path through a
graph without cycles, whose nodes are the places between turns and the role that comes next. A path's
weight is one whole number: the cost in its high digits, below it the edits' letters at places of fixed
width, the first edit highest and zeros after the last. The least number is therefore the cheapest repair,
and of equally cheap ones the first in alphabetical order.

Turns stream through tasks in order of their conversations. The first pass reads a few bytes a turn, the
second applies the edits to the texts, so no conversation's text is ever held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of a truncated turn that stays
BLANKS = " \t\n\x0b\f\r"
REMEMBERED = 40  # turns of conversations whose edits a worker remembers
ROWS = 1000  # of a returned batch, at most; texts may be long

_BITS = 3  # a letter's place
_DIGIT = {letter: k for k, letter in enumerate(sorted(COST), 1)}
_LETTER = {k: letter for letter, k in _DIGIT.items()}
# what came last: nothing, a system, a user or an assistant turn
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_TURN = (("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER))  # a new or changed turn, and what then came last
_ENDS = (_NOTHING, _ASSISTANT)
_IN_ORDER = ("turn", "role", "digest")  # nulls come first


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one for each conversation.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are taken by ``turn``, nulls first;
    those with the same number by role, then by a hash of role and text. ``gaps`` are numbers missing
    between its least and its greatest. A turn counts for its first fault: ``blank`` (white space only),
    ``duplicate`` (role and text came before) or ``truncated`` (doesn't end in a full stop, exclamation or
    question mark). Blank turns and duplicates must go. ``illegal`` counts neighbours whose roles can't follow each other.
    ``audit`` holds the edits' letters in order and ``cost`` what they and the truncated turns left cost.
    Null roles and texts count as empty, turns without a conv_id are ignored, an empty table has no rows.
    """
    end = F.substring(F.rtrim(F.col("text"), F.lit(BLANKS)), -1, 1)
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    marks = _turns(turns).select("conv_id", F.col("turn"), F.substring("role", 1, 1).alias("initial"), "role", fault.alias("fault"), "digest")
    kind = dict(marks.dtypes)["conv_id"]
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", *_IN_ORDER).drop("role")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return ordered.mapInArrow(_plan, f"conv_id {kind}, {counts}")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows (conv_id, position, role, text, edit): the turns that the ``plans`` for them leave or insert.

    ``position`` counts from 0; ``edit`` is the turn's letter in the audit. A conversation's rows lie in
    one partition, beside each other and in order. Inserted turns have an empty text.
    """
    rows = _turns(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", "digest")
    first = plans.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), "audit", F.lit(""))
    kind = dict(rows.dtypes)["conv_id"]
    ordered = first.union(rows).toDF(*rows.columns).repartition("conv_id").sortWithinPartitions("conv_id", "part", *_IN_ORDER)
    return ordered.select("conv_id", "part", "role", "text").mapInArrow(_apply, f"conv_id {kind}, position long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Rows (conv_id, sha256) over the lines ``role:text`` of each conversation of ``apply_repairs``."""
    kind = dict(repaired.dtypes)["conv_id"]
    return repaired.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(_hash, f"conv_id {kind}, sha256 string")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.md5(F.concat_ws(":", F.char_length("role"), "role", "text")))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    current, out = None, []
    for batch in batches:
        ids = batch.column(0)
        for conv, turn, initial, fault, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or conv != current.conv:
                if current is not None:
                    out.append(current.row())
                current = _Conversation(conv)
            current.add(turn, initial, fault, digest)
        if out:
            yield _batch(out, names, ids.type)
            out = []
    if current is not None:
        yield _batch([current.row()], names, ids.type)


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    first, *others = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(first, id_type), *map(pa.array, others)], names)


class _Conversation:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, conv):
        self.conv, self.seen, self.shape = conv, set(), []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.least = self.last = self.initial = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, initial: str, fault: str, digest: str) -> None:
        if turn is not None and turn != self.last:
            self.least = turn if self.least is None else self.least
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if fault != "blank" and digest in self.seen:
            fault = "duplicate"
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        kept = initial if initial in ("s", "u", "a") else "o"
        self.shape.append("x" if fault in ("blank", "duplicate") else kept.upper() if fault else kept)

    def row(self) -> tuple:
        shape = "".join(self.shape)
        cost, audit = remembered_edits(shape) if len(shape) <= REMEMBERED else cheapest_edits(shape)
        gaps = self.last - self.least + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.counts.values(), self.illegal, cost, audit)


def cheapest_edits(shape: str) -> tuple[int, str]:
    """The least cost and the edits' letters for a conversation, of which each character is a turn.

    ``s``, ``u`` and ``a`` stand for the role's initial, ``o`` for any other, capitals for truncated turns and
    ``x`` for a turn that must go.
    """
    width = _BITS * (3 * len(shape) + 4)  # no path through the graph has more edits
    letters = (1 << width) - 1

    def before(edit: str, rest: int, extra: int = 0) -> int:
        """The weight of ``rest`` with one more edit before it, whose letters move one place down."""
        return (rest & ~letters) + (COST[edit] + extra << width) + (_DIGIT[edit] << width - _BITS) + ((rest & letters) >> _BITS)

    def with_inserts(best: list[int]) -> list[int]:
        once = [min(best[last], before(INSERT, best[_TURN[last][1]])) for last in range(4)]
        return [min(once[last], before(INSERT, once[_TURN[last][1]])) for last in range(4)]

    never = 1 << width + 64
    best = with_inserts([0 if last in _ENDS else never for last in range(4)])
    for turn in reversed(shape):
        choices = [[before(DELETE, rest)] for rest in best]
        if turn != "x":
            extra = TRUNCATED_COST if turn.isupper() else 0
            for last in range(4):
                choices[last].append(before(REROLE, best[_TURN[last][1]], extra))
                if (last, turn.lower()) in _AFTER:
                    choices[last].append(before(KEEP, best[_AFTER[last, turn.lower()]], extra))
        best = with_inserts([min(c) for c in choices])
    edits = format(best[_NOTHING] & letters, f"0{width // _BITS}o")  # a place is one octal digit
    return best[_NOTHING] >> width, "".join(_LETTER[int(k)] for k in edits.rstrip("0"))


@lru_cache(maxsize=50_000)
def remembered_edits(shape: str) -> tuple[int, str]:
    """``cheapest_edits``, found once for each shape that a worker meets."""
    return cheapest_edits(shape)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, position, last, current, out = "", 0, 0, _NOTHING, None, []
    names = ["conv_id", "position", "role", "text", "edit"]

    def turn(role: str | None, text: str) -> None:
        """Add one turn, with the role that comes next if none is given."""
        nonlocal position, last
        if role is None:
            role, last = _TURN[last]
        else:
            last = _AFTER[last, role[0]]
        out.append((current, position, role, text, audit[at]))
        position += 1

    def inserts() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == INSERT:
            turn(None, "")
            at += 1

    for batch in batches:
        kind = batch.column(0).type
        for start in range(0, len(batch), ROWS):
            for conv, part, role, text in zip(*(c.to_pylist() for c in batch.slice(start, ROWS).columns), strict=True):
                if not part:
                    current, audit, at, position, last = conv, text, 0, 0, _NOTHING
                    inserts()
                    continue
                if audit[at] != DELETE:
                    turn(role if audit[at] == KEEP else None, text)
                at += 1
                inserts()
            if out:
                yield _batch(out, names, kind)
                out.clear()


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, out, kind = None, None, [], None
    for batch in batches:
        kind = batch.column(0).type
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if conv != current:
                if digest:
                    out.append((current, digest.hexdigest()))
                current, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        if out:
            yield _batch(out, ["conv_id", "sha256"], kind)
            out = []
    if digest:
        yield _batch([(current, digest.hexdigest())], ["conv_id", "sha256"], kind)
