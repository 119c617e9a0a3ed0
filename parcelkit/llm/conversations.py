"""Repairing the structure of conversations by weighted parsing.

A sound conversation is empty, or has an optional system turn and then one or
more exchanges of a user and an assistant turn.  The grammar is in Chomsky
normal form: a symbol (p, q) stands for turns that lead from state p of that
order to state q, and is made either of two symbols (p, r) and (r, q) over
neighbouring spans or of one turn, edited, with any inserted turns around it.
The cell of a span holds the cheapest edits for every symbol.  Cells are
combined bottom-up by span length.  As the symbols allow every split of a span
and all splits have the same cheapest edits, one split per span is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.tables import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: States: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads from each state, by the first letter of its role.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Moves that an inserted or rewritten turn can make.
FREE_MOVES = MOVES["u"] | MOVES["a"]
SOUND_ENDS = (START, ASSISTANT)

ROLES, FAULTS = "sua?", ("none", "blank", "duplicate", "truncated")
SOUND_PAIRS = ("su", "ua", "au")

#: White space of the texts: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE = "\t\n\x0b\x0c\r "
NULL_TURN = -(2**63)

Cell = dict[tuple[int, int], tuple[int, str]]

PARSED = ("conv string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "blocks array<int>, edits array<array<string>>")


class Repair(NamedTuple):
    report: DataFrame
    turns: DataFrame


def _cheapest(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in options:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    return _cheapest(((p, q), (cost + more, audit + rest))
                     for (p, r), (cost, audit) in left.items()
                     for (start, q), (more, rest) in right.items() if start == r)


def _inserted() -> Cell:
    """Closure of insertion: no turn, one turn or several between two neighbours."""
    none = {(p, p): (0, "") for p in range(4)}
    one = none | {(p, q): (INSERT, "I") for p, q in FREE_MOVES.items()}
    return combined(combined(one, one), one)


def turn_cell(role: str, fault: str) -> Cell:
    """The cheapest edits of one turn with any turns inserted around it."""
    options = [((p, p), (DELETE, "D")) for p in range(4)]
    if fault in ("none", "truncated"):
        extra = TRUNCATED if fault == "truncated" else 0
        options += [((p, q), (KEEP + extra, "K")) for p, q in MOVES.get(role, {}).items()]
        options += [((p, q), (REROLE + extra, "R")) for p, q in FREE_MOVES.items()]
    return combined(combined(_inserted(), _cheapest(iter(options))), _inserted())


#: One letter for every pair of a role's initial and a fault.
CODES = {chr(ord("A") + i): (role, fault) for i, (role, fault) in enumerate((r, f) for r in ROLES for f in FAULTS)}
TURN_CELLS = {code: turn_cell(*meaning) for code, meaning in CODES.items()}


def parse(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: one letter an edit (Keep, Rerole, Delete or
    Insert) in the order of turns, the least in ASCII order among equally cheap ones."""
    cells = [TURN_CELLS[code] for code in codes]
    while len(cells) > 1:
        pairs = [combined(left, right) for left, right in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return min(cells[0][START, end] for end in SOUND_ENDS if (START, end) in cells[0]) if cells else (0, "")


def _edited(codes: str, audit: str) -> list[str]:
    """What every turn becomes: u or a for an inserted turn, K for the turn itself, U or A for
    the turn with a new role, nothing for a deleted one."""
    state, results, waiting, turns = START, [], "", iter(codes)
    for edit in audit:
        if edit == "D":
            next(turns)
        elif edit == "K":
            state = MOVES[CODES[next(turns)][0]][state]
            waiting += "K"
        else:
            state = FREE_MOVES[state]
            role = "u" if state == USER else "a"
            waiting += role if edit == "I" else role.upper()
            if edit == "R":
                next(turns)
        if edit != "I":
            results.append(waiting)
            waiting = ""
    if waiting:
        results[-1] += waiting
    return results


@lru_cache(maxsize=10_000)
def _findings(codes: str) -> tuple[tuple, list[str]]:
    cost, audit = parse(codes)
    faults = [CODES[code][1] for code in codes]
    roles = [CODES[code][0] for code in codes]
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:]))
    return (*(faults.count(fault) for fault in FAULTS[1:]), illegal, cost, audit), _edited(codes, audit)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse conversations given as (conv, parts), each part a block number and its turns' codes."""
    schema = pa.schema([("conv", pa.string()), *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
                        ("audit", pa.string()), ("blocks", pa.list_(pa.int32())), ("edits", pa.list_(pa.list_(pa.string())))])
    for batch in batches:
        rows = []
        for conv, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes = "".join(code for part in parts for code in part["codes"])
            # long conversations are all different: remembering them would only fill the memory
            values, edits = _findings(codes) if len(codes) < 100 else _findings.__wrapped__(codes)
            each, per_block = iter(edits), []
            for part in parts:
                per_block.append(["".join(next(each) for _ in code) for code in part["codes"]])
            rows.append((conv, *values, [part["block"] for part in parts], per_block))
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
                                         if rows else [pa.array([], field.type) for field in schema], schema=schema)


def _code(role: Column, fault: Column) -> Column:
    """The letter of CODES for the number of a role's initial in ROLES and of a fault in FAULTS."""
    return F.char(ord("A") + len(FAULTS) * role + fault)


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repair:
    """Find the faults of every conversation and the cheapest edits that give it a sound order.

    A turn is blank (no text but white space), else a duplicate (role and text
    occurred earlier), else truncated (its text does not end in ``.``, ``!`` or ``?``).
    Keeping a turn costs nothing, giving it the role user or assistant 3, deleting it 4
    and inserting an empty user or assistant turn 3.  Blank and duplicate turns must
    go; a truncated turn that stays costs 3 more.

    ``report`` has a row for every conversation: its id, gaps (missing turn
    numbers), blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow each other), cost and audit (the edits' initials).  ``turns`` holds the
    repaired turns: the id, position (sorts the turns of a conversation), role and text.

    Turns count in order of their number, null first; those with equal numbers
    are ordered by role.  Repeated rows are duplicates.  A null role or text counts as
    one space.  Rows with a null id belong to no conversation and are left out.
    Other columns have no influence; an empty table gives empty results.

    A very long conversation is ordered in parts by many tasks; in one task it
    is a few letters a turn, much like its audit.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("string").alias("conv"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(NULL_TURN)).alias("place"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    ).withColumn("said", F.md5("text"))
    keys = ["conv", "place", "role", "said"]
    ended = F.rtrim("text", F.lit(WHITE))
    distinct = rows.select(*keys, (ended == "").alias("is_blank"),
                           (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("is_cut")
                           ).groupBy(*keys, "is_blank", "is_cut").count()
    first = distinct.groupBy("conv", "role", "said").agg(F.min("place").alias("first_place"))
    repeated = F.col("place") > F.col("first_place")
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(
        F.col("role").startswith("a"), 2).otherwise(3)
    later = F.when(F.col("is_blank"), 1).otherwise(2)
    fault = F.when(F.col("is_blank"), 1).when(repeated, 2).when(F.col("is_cut"), 3).otherwise(0)
    codes = F.concat(_code(initial, fault), F.repeat(_code(initial, later), (F.col("count") - 1).cast("int")))
    # dealt by ranges of the order itself, a long conversation falls into several blocks
    ordered = (distinct.join(first, ["conv", "role", "said"]).select(*keys, codes.alias("codes"))
               .repartitionByRange(*keys).withColumn("block", F.spark_partition_id()))
    blocks = stored(ordered.groupBy("conv", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "said", "codes"))).alias("rows")), "turn_blocks")
    parts = F.sort_array(F.collect_list(F.struct("block", F.col("rows.codes").alias("codes")))).alias("parts")
    parsed = stored(blocks.groupBy("conv").agg(parts).mapInArrow(_repair_batches, PARSED), "parsed_conversations")

    number = F.when(F.col("place") != NULL_TURN, F.col("place"))
    gaps = distinct.groupBy("conv").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"))
    conv_type = turns.schema[conv_col].dataType
    conv_id = F.col("conv").cast(conv_type).alias(conv_col)
    report = parsed.join(gaps, "conv").select(
        conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = parsed.select("conv", F.explode(F.arrays_zip("blocks", "edits")).alias("e")).select(
        "conv", F.col("e.blocks").alias("block"), F.col("e.edits").alias("edits"))
    edited = blocks.join(edits, ["conv", "block"]).select(
        "conv", "block", F.posexplode(F.arrays_zip("rows", "edits")).alias("row", "r")).select(
        "conv", "block", "row", "r.rows.place", "r.rows.role", "r.rows.said", F.col("r.edits").alias("becomes")).where(
        "becomes != ''")
    texts = rows.groupBy(*keys).agg(F.first("text").alias("text"))
    step = F.col("letter")
    repaired = edited.join(texts, keys).select(
        "*", F.posexplode(F.split("becomes", "")).alias("step", "letter")).where("letter != ''").select(
        conv_id, F.struct("block", "row", "step").alias("position"),
        F.when(step == "K", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"),
        F.when(step.isin("K", "U", "A"), F.col("text")).otherwise("").alias("text"))
    return Repair(report, repaired)
