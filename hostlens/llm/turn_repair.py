"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A good conversation is empty or has user and assistant turns in alternation,
from a user's to an assistant's, perhaps after one system turn: its roles'
initials are ``(s?(ua)+)?``.  Repair finds the cheapest edits that make a
conversation so.  Keeping a turn is free, giving it the role of user or
assistant costs 1, deleting it 2 and inserting an empty turn 5.  Blank and
repeated turns must go; a cut-off turn that stays costs 5 more.  The edits'
initials in order (D, I, K, R) are the conversation's audit; of equally cheap
ones the least text counts.

Turns are aligned with target texts of each length that could be the cheapest
(Wagner-Fischer), only within the band that the best cost so far leaves
(Ukkonen).  Long conversations are aligned in blocks of ``BLOCK`` turns: for each
role a block may go on from and end with, its cheapest edits are known, and the
cheapest way through all blocks is the cheapest for the whole.

One task decides on a conversation's turns from one letter each; texts stream
past and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hostlens.llm.stored import stored

BLOCK = 16
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# What may follow each role ("": nothing yet).
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

BLANKS = " \t\n\x0b\x0c\r"

Edits = tuple[float, str]  # cost and audit

FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def target_roles(first: str, length: int) -> str:
    """The role initials of ``length`` turns from ``first`` on."""
    return (first + "ua" * length if first == "s" else "ua" * length if first == "u" else "au" * length)[:length]


def gap_cost(more: int) -> int:
    """The least cost of ``more`` turns too many, or of as many missing if negative."""
    return DELETE * more if more > 0 else -INSERT * more


def fit_cost(turn: str, role: str) -> float:
    """The cost of letting a turn stand for ``role``."""
    if turn == "-" or turn.lower() != role and role not in ROLES:
        return inf
    return (turn.lower() != role) * REROLE + turn.isupper() * CUT_OFF


def align(turns: str, target: str, limit: float) -> Edits | None:
    """The cheapest edits of ``turns`` to ``target``, the least audit of equal ones;
    None if they cost more than ``limit``.

    A turn is its role's initial, in upper case if cut off, or "-" if it must go."""
    n, m = len(turns), len(target)
    # Diagonals i - j on which a way within the limit can lie.
    band = [k for k in range(-m, n + 1) if gap_cost(k) + gap_cost(n - m - k) <= limit]
    if not band:
        return None
    cost = [[inf] * (m + 2) for _ in range(n + 2)]  # of turns[i:] to target[j:]
    for i in range(n, -1, -1):
        for j in range(min(m, i - band[0]), max(0, i - band[-1]) - 1, -1):
            if i == n and j == m:
                cost[i][j] = 0
                continue
            delete = DELETE + cost[i + 1][j]
            insert = INSERT + cost[i][j + 1] if j < m and target[j] in ROLES else inf
            stay = fit_cost(turns[i], target[j]) + cost[i + 1][j + 1] if i < n and j < m else inf
            cost[i][j] = min(delete, insert, stay)
    if cost[0][0] > limit or cost[0][0] == inf:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:  # the first letter that keeps to the least cost
        if i < n and cost[i][j] == DELETE + cost[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] in ROLES and cost[i][j] == INSERT + cost[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


@lru_cache(maxsize=1 << 15)
def block_edits(turns: str, first: str) -> dict[str, Edits]:
    """The cheapest edits of a block of turns to any number of turns from role
    ``first`` on, by the role of the last."""
    n, best = len(turns), {}
    if first == "s" and "s" not in turns.lower():
        return best  # a system turn can only be kept
    dearest = DELETE * n + 3 * INSERT  # all turns new, or all but a system turn
    for m in sorted(range(1, n + dearest // INSERT + 1), key=lambda m: gap_cost(n - m)):
        last = target_roles(first, m)[-1]
        found = align(turns, target_roles(first, m), best.get(last, (dearest, ""))[0])
        if found:
            best[last] = min(found, best.get(last, found))
    return best


def cheapest_edits(turns: str) -> Edits:
    """The cheapest edits of a whole conversation."""
    states: dict[str, Edits] = {"": (0, "")}
    for at in range(0, len(turns), BLOCK):
        block, after = turns[at : at + BLOCK], {}
        for role, (cost, audit) in states.items():
            ways = [(role, (DELETE * len(block), "D" * len(block)))]
            ways += [way for first in NEXT[role] for way in block_edits(block, first).items()]
            for last, (more, edits) in ways:
                after[last] = min(after.get(last, (inf, "")), (cost + more, audit + edits))
        states = after
    return min(states[role] for role in ENDS if role in states)


def in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows in one task and in order: by turn, those without one
    first; turns of one number by role and a hash of the text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns), strict=True)


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``size`` characters in the last column."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += 64 + len(row[-1])
        if length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def examine(turns: Iterator[tuple]) -> tuple:
    """The columns of ``FOUND`` for one conversation's turns (id, turn, role,
    digest, initial, blank, cut off) in order."""
    letters, initials, seen = [], [], set()
    blanks = copies = cut_off = distinct = 0
    lowest = highest = None
    for _, number, _, digest, initial, blank, cut in turns:
        if blank:
            blanks += 1
        elif digest in seen:
            copies += 1
        elif cut:
            cut_off += 1
        letters.append("-" if blank or digest in seen else initial.upper() if cut else initial)
        initials.append(initial)
        seen.add(digest)
        if number is not None and number != highest:
            lowest, highest, distinct = number if lowest is None else lowest, number, distinct + 1
    gaps = highest - lowest + 1 - distinct if distinct else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, blanks, copies, cut_off, illegal, *cheapest_edits("".join(letters))


def prepared(turns: DataFrame) -> DataFrame:
    """``turns`` with empty texts for null ones, and a hash of role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))))


def _schema(turns: DataFrame, columns: str) -> tuple[T.StructType, pa.Schema]:
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(columns)])
    return schema, to_arrow_schema(schema)


def audit_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):
    ``gaps`` in the turns' numbers, the number of ``blank``, ``duplicate`` (an earlier
    turn has role and text) and ``truncated`` turns (no ``.``, ``!`` or ``?`` at the end),
    each turn counted for the first of these only, pairs of neighbours in ``illegal``
    order, and the ``cost`` and ``audit`` of the cheapest edits.

    Null roles and texts count as empty; rows without a ``conv_id`` are left out."""
    core, initial = F.rtrim("text", F.lit(BLANKS)), F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    cut = ~F.substring(core, -1, 1).isin(".", "!", "?")
    rows = prepared(turns).select("conv_id", "turn", "role", "digest", known.alias("initial"), (core == "").alias("blank"), cut.alias("cut"))
    schema, arrow = _schema(turns, FOUND)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talks = groupby(rows_of(batches), key=lambda row: row[0])
        yield from batches_of(((i, *examine(talk)) for i, talk in talks), arrow)

    return in_order(rows).mapInArrow(work, schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``turns`` after the edits of ``audits`` (``conv_id``, ``audit``): ``conv_id``,
    ``turn`` (counted from 0), ``role`` and ``text``, each conversation in one task and
    in order.

    A conversation's audit comes before its turns, so they need not be held."""
    columns = ["conv_id", "edits", "turn", "role", "digest", "text"]
    edits = audits.select("conv_id", F.col("audit").alias("edits"))
    rows = prepared(turns).select("*", F.lit(None).cast("string").alias("edits")).select(columns)
    heads = edits.select("*", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns[2:]])
    schema, arrow = _schema(turns, "turn long, role string, text string")

    def edited(talk: Iterator[tuple]) -> Iterator[tuple]:
        i, audit, *_ = next(talk)
        length, place = len(audit) - audit.count("D"), 0
        for edit in audit:
            _, _, _, role, _, text = next(talk) if edit != "I" else (None, None, None, None, None, "")
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["ua"[(place - length) % 2]]
            yield i, place, role, text
            place += 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talks = groupby(rows_of(batches), key=lambda row: row[0])
        yield from batches_of((row for _, talk in talks for row in edited(talk)), arrow)

    first = F.col("edits").isNull()
    return in_order(rows.union(heads).withColumn("after", first), "after").drop("after").mapInArrow(work, schema)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``, for turns
    that stand in order as ``repaired_turns`` returns them."""
    schema, arrow = _schema(turns, "sha256 string")

    def lines(talk: Iterator[tuple]) -> str:
        total = hashlib.sha256()
        for k, (_, _, role, text) in enumerate(talk):
            total.update(f"{chr(10) * (k > 0)}{role}:{text}".encode())
        return total.hexdigest()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talks = groupby(rows_of(batches), key=lambda row: row[0])
        yield from batches_of(((i, lines(talk)) for i, talk in talks), arrow)

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(work, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``audit_turns`` finds, stored, and the repaired turns."""
    audits = stored(audit_turns(turns))
    return audits, repaired_turns(turns, audits)
