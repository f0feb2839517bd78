"""Cheapest repair of conversations whose turns are out of order, blank, repeated or cut off.

A repaired conversation is an optional system turn followed by user and assistant in alternation. Which turns to keep, give
another role, delete or insert is a shortest path through the states of that pattern, found by the Viterbi recursion from
the last turn back: the cost of finishing from each state.

Rows are sorted into ranges of conversation and turn, and each range is cut into pieces. A conversation that lies in one
piece is repaired on the spot. Where one spans several pieces, all of them start at once from a speculative vector of costs.
Every piece then gets the vector of the piece after it, and runs again only if that differs from what it had by more than a
constant, until nothing changes. Vectors soon agree, as the pattern has four states and every state can be left for 3. The
edits are traced forwards in the same way, from speculative states, choosing the first letter in ASCII order wherever
several edits cost the least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.session import materialize

PIECE_ROWS = 4096
PIECE_CHARS = 4 << 20
KEY_CHARS = 256

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# States: nothing yet, after a system turn, after a user, after an assistant. What each may be followed by:
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that an inserted or changed turn has there. A conversation may end in state 0 or 3.
WANTED = ("u", "u", "a", "u")
FINISH = (0, 2 * INSERT, INSERT, 0)
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"

Vector = tuple[int, int, int, int]


def relative(costs: list[int]) -> Vector:
    """Costs less their minimum: vectors that differ by a constant are equal."""
    low = min(costs)
    return tuple(c - low for c in costs)


def options(mark: str, state: int, after: Vector) -> Iterator[tuple[str, int, int]]:
    """Letter, next state and cost to the end of each edit that uses up a turn. ``mark``: see :func:`marks`."""
    yield "D", state, DELETE + after[state]
    if mark not in "BD":
        extra, to = CUT_OFF * mark.isupper(), AFTER[state].get(mark.lower())
        if to is not None:
            yield "K", to, KEEP + extra + after[to]
        to = AFTER[state][WANTED[state]]
        yield "R", to, REROLE + extra + after[to]


@lru_cache(1 << 16)
def costs_before(mark: str, after: Vector) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, given those after it."""
    costs = [min(cost for *_, cost in options(mark, state, after)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[s], INSERT + costs[AFTER[s][WANTED[s]]]) for s in range(4)]
    return tuple(costs)


@lru_cache(1 << 16)
def cheapest(mark: str, state: int, after: Vector) -> tuple[str, int]:
    """The least letters, in ASCII order, of the cheapest edits up to and including this turn, and the state after it."""
    costs, letters = costs_before(mark, after), ""
    while True:
        found = [(letter, to, "") for letter, to, cost in options(mark, state, after) if cost == costs[state]]
        to = AFTER[state][WANTED[state]]
        if INSERT + costs[to] == costs[state]:
            found.append(("I", to, "more"))
        letter, state, more = min(found)
        letters += letter
        if not more:
            return letters, state


def backwards(turns: str, after: Vector) -> Vector:
    """Relative costs before the first of ``turns`` (a mark each), given those after the last."""
    for mark in reversed(turns):
        after = relative(costs_before(mark, after))
    return after


def traced(turns: str, after: Vector, state: int, ends: bool) -> tuple[str, int]:
    """Letters of the edits of ``turns`` from ``state`` on, with what is inserted at the end if it ``ends`` there."""
    vectors = [after]
    for mark in reversed(turns[1:]):
        vectors.append(relative(costs_before(mark, vectors[-1])))
    out = []
    for mark in turns:
        letters, state = cheapest(mark, state, vectors.pop())
        out.append(letters)
    if ends:
        out.append("I" * (FINISH[state] // INSERT))
    return "".join(out), state


def mark(role: str, text: str) -> str:
    """``B`` for a blank text, else the role's initial (``x`` if the pattern has none such), in upper case if cut off."""
    bare = text.rstrip(BLANKS)
    if not bare:
        return "B"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial if bare[-1] in ".!?" else initial.upper()


def edited(audit: str, state: int, turns: str, roles: list[str], texts: list[str]) -> tuple[list[dict], int]:
    """The turns that the edits leave, and what the edits cost."""
    out, cost, i = [], 0, 0
    for letter in audit:
        if letter == "D":
            cost += DELETE
        elif letter == "I":
            out.append({"role": ROLES[WANTED[state]], "text": ""})
            cost += INSERT
        else:
            changed = letter == "R"
            out.append({"role": ROLES[WANTED[state]] if changed else roles[i], "text": texts[i]})
            cost += REROLE * changed + CUT_OFF * turns[i].isupper()
        if letter != "D":
            state = AFTER[state][out[-1]["role"][0]]
        i += letter != "I"
    return out, cost


def piece_type(conv: T.DataType) -> T.StructType:
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    number = {name: T.LongType() for name in ("gaps", "illegal", "first_turn", "last_turn", "cost")}
    fields = {"conv": conv, "part": T.IntegerType(), "no": T.IntegerType(), "whole": T.BooleanType(), "marks": T.StringType(), **number,
              "first_initial": T.StringType(), "last_initial": T.StringType(), "digests": T.ArrayType(T.BinaryType()),
              "audit": T.StringType(), "turns": T.ArrayType(turn)}
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def pair_faults(before: tuple, after: tuple) -> tuple[int, int]:
    """Turns missing between two neighbours (each a turn and an initial), and whether their roles may not follow each other."""
    gap = max(0, after[0] - before[0] - 1) if before[0] is not None and after[0] is not None else 0
    return gap, before[1] + after[1] not in ("su", "ua", "au")


class Pieces:
    """Cuts one sorted range of rows into pieces, and repairs the conversations that surely lie in one of them."""

    def __init__(self, part: int, rows: int):
        self.part, self.rows, self.done, self.open = part, rows, [], []
        self.first = True

    def add(self, conv, turn, role: str, text: str) -> None:
        if self.open and self.open[-1]["conv"] != conv:
            self.close(last=False)
        if not self.open or len(self.open[-1]["roles"]) >= self.rows or self.open[-1]["chars"] > PIECE_CHARS:
            self.open.append({"conv": conv, "no": len(self.open), "roles": [], "texts": [], "marks": [], "digests": [], "gaps": 0, "illegal": 0,
                              "chars": 0, "first": (turn, role[:1]), "last": self.open[-1]["last"] if self.open else None})
        piece, now = self.open[-1], (turn, role[:1])
        if piece["last"]:
            gap, illegal = pair_faults(piece["last"], now)
            piece["gaps"] += gap
            piece["illegal"] += illegal
        piece["last"] = now
        piece["roles"].append(role)
        piece["texts"].append(text)
        piece["marks"].append(mark(role, text))
        piece["digests"].append(hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest())
        piece["chars"] += len(text) + 64

    def close(self, last: bool) -> None:
        """End of a conversation; the first and the last of a range may go on in another one."""
        whole = len(self.open) == 1 and not self.first and not last
        for piece in self.open:
            row = {name: piece[name] for name in ("conv", "no", "gaps", "illegal")}
            row |= {"part": self.part, "whole": whole, "first_turn": piece["first"][0], "first_initial": piece["first"][1],
                    "last_turn": piece["last"][0], "last_initial": piece["last"][1]}
            marks = "".join(piece["marks"])
            if whole:
                seen: set[bytes] = set()
                marks = "".join("D" if m != "B" and (d in seen or seen.add(d)) else m for m, d in zip(marks, piece["digests"]))
                audit, _ = traced(marks, FINISH, 0, ends=True)
                turns, cost = edited(audit, 0, marks, piece["roles"], piece["texts"])
                row |= {"marks": marks, "audit": audit, "turns": turns, "cost": cost}
            else:
                turns = [{"role": r, "text": t} for r, t in zip(piece["roles"], piece["texts"])]
                row |= {"marks": marks, "digests": piece["digests"], "turns": turns}
            self.done.append(row)
        self.open, self.first = [], False


def cut_pieces(rows: DataFrame, piece_rows: int) -> DataFrame:
    """``rows`` (``conv``, ``turn``, ``role``, ``text``) in order, as pieces of conversations."""
    kind = piece_type(rows.schema["conv"].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, pieces = to_arrow_schema(kind), Pieces(TaskContext.get().partitionId(), piece_rows)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                for row in batch.slice(start, 1000).to_pylist():
                    pieces.add(row["conv"], row["turn"], row["role"], row["text"])
                if pieces.done:
                    yield pa.RecordBatch.from_pylist(pieces.done, arrow)
                    pieces.done = []
        if pieces.open:
            pieces.close(last=True)
            yield pa.RecordBatch.from_pylist(pieces.done, arrow)

    keys = ["conv", F.asc_nulls_first("turn"), "role", "head", "hash", "row"]
    keyed = rows.withColumns({"head": F.left("text", F.lit(KEY_CHARS)), "hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ordered.select("conv", "turn", "role", "text").mapInArrow(run, kind)


def settled(pieces: DataFrame, given: str, made: str, run, neighbour: str) -> DataFrame:
    """Run every piece from what its neighbour made, again and again until that is what each was last ``given``.

    ``pieces`` has the keys ``conv``, ``part``, ``no``, those of the neighbour under ``neighbour``, ``given`` and ``made``.
    """
    spark = pieces.sparkSession
    while True:
        made_there = pieces.select(F.col("conv").alias("_conv"), F.struct("part", "no").alias("_at"), F.col(made).alias("_made"))
        beside = (F.col("conv") == F.col("_conv")) & (F.col(neighbour) == F.col("_at"))
        news = pieces.join(made_there, beside, "left").withColumn("_given", F.coalesce("_made", given)).drop("_conv", "_at", "_made")
        news = news.withColumn("_changed", F.col("_given") != F.col(given)).withColumn(given, F.col("_given")).drop("_given")
        news = materialize(news, spark, "pieces")
        if news.where("_changed").isEmpty():
            return pieces
        again = news.where("_changed").drop("_changed")
        pieces = materialize(news.where("not _changed").drop("_changed").unionByName(again.mapInArrow(run, again.schema)), spark, "pieces")


def replaced(batch: pa.RecordBatch, **columns: list) -> pa.RecordBatch:
    for name, values in columns.items():
        i = batch.schema.get_field_index(name)
        batch = batch.set_column(i, name, pa.array(values, batch.schema.field(i).type))
    return batch


def run_backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("marks").to_pylist(), batch.column("after").to_pylist())
        yield replaced(batch, before=[backwards(turns, tuple(after)) for turns, after in pairs])


def run_forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [traced(r["marks"], tuple(r["after"]), r["enter"], r["next"] is None) for r in batch.to_pylist()]
        yield replaced(batch, audit=[audit for audit, _ in found], leave=[state for _, state in found])


def repair_split(pieces: DataFrame) -> DataFrame:
    """Repair conversations that span several pieces, or may do so; same columns as ``pieces``."""
    spark = pieces.sparkSession
    at = F.struct("part", "no")
    # A turn is a duplicate unless it is the first with its digest. The first ones are found without moving texts.
    single = pieces.select("conv", "part", "no", F.posexplode("digests").alias("i", "digest"), "marks")
    single = single.where(F.substring("marks", F.col("i") + 1, F.lit(1)) != "B")
    firsts = single.groupBy("conv", "digest").agg(F.min(F.struct("part", "no", "i")).alias("at")).select("conv", "at.*")
    firsts = firsts.groupBy("conv", "part", "no").agg(F.collect_list("i").alias("firsts"))
    # One row for each range that a conversation touches, with its neighbours among these.
    ends = pieces.groupBy("conv", "part").agg(F.max("no").alias("last"), F.max_by(F.struct("last_turn", "last_initial"), "no").alias("end"))
    order = Window.partitionBy("conv").orderBy("part")
    ends = ends.select("conv", "part", "last", F.lead("part").over(order).alias("next_part"), F.lag(F.struct("part", F.col("last").alias("no"), "end")).over(order).alias("back"))

    light = pieces.drop("digests", "turns", "audit", "cost").join(firsts, ["conv", "part", "no"], "left").join(ends, ["conv", "part"])
    letters = F.transform(F.split("marks", ""), lambda m, i: F.when((m == "B") | F.array_contains("firsts", i), m).otherwise("D"))
    initial = lambda c: F.coalesce(c, F.lit(""))
    gap = F.greatest(F.col("first_turn") - F.col("back.end.last_turn") - 1, F.lit(0))
    pair = F.concat(initial(F.col("back.end.last_initial")), initial(F.col("first_initial")))
    across = (F.col("no") == 0) & F.col("back").isNotNull()
    light = light.select(
        "conv", "part", "no", F.array_join(letters, "").alias("marks"),
        (F.col("gaps") + F.when(across, F.coalesce(gap, F.lit(0))).otherwise(0)).alias("gaps"),
        (F.col("illegal") + F.when(across & ~pair.isin("su", "ua", "au"), 1).otherwise(0)).alias("illegal"),
        F.when(F.col("no") < F.col("last"), F.struct("part", (F.col("no") + 1).alias("no")))
        .when(F.col("next_part").isNotNull(), F.struct(F.col("next_part").alias("part"), F.lit(0).alias("no"))).alias("next"),
        F.when(F.col("no") > 0, F.struct("part", (F.col("no") - 1).alias("no")))
        .when(F.col("back").isNotNull(), F.struct("back.part", "back.no")).alias("previous"),
        F.array(*[F.lit(c) for c in FINISH]).alias("after"), F.array(*[F.lit(c) for c in FINISH]).alias("before"),
        F.lit(0).alias("enter"), F.lit(0).alias("leave"), F.lit("").alias("audit"),
    )
    light = materialize(light.mapInArrow(run_backwards, light.schema), spark, "pieces")
    light = settled(light, "after", "before", run_backwards, "next")
    light = materialize(light.mapInArrow(run_forwards, light.schema), spark, "pieces")
    light = settled(light, "enter", "leave", run_forwards, "previous")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                r = row.to_pylist()[0]
                roles, texts = [t["role"] for t in r["turns"]], [t["text"] for t in r["turns"]]
                turns, cost = edited(r["audit"], r["enter"], r["marks"], roles, texts)
                yield replaced(row, turns=[turns], cost=[cost])

    found = light.select("conv", "part", "no", "marks", "gaps", "illegal", "audit", "enter")
    joined = pieces.drop("marks", "gaps", "illegal", "audit").join(found, ["conv", "part", "no"])
    return joined.mapInArrow(run, joined.schema).select(*pieces.columns)


def repair_conversations(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """Every conversation with the least costly edits that give it an optional system turn, then user and assistant in turns.

    Keeping a turn is free, another role costs 3, deleting one 4, inserting an empty one 3. Blank turns, and those whose role
    and text came earlier, must be deleted; a turn that ends in none of ``.!?`` costs 3 more unless deleted.

    Returns pieces of conversations: ``conv_col``, ``part`` and ``no`` (their order), ``whole`` (no other piece), the faults
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost``, ``audit`` (a letter for each edit: Keep, Rerole, Delete, Insert) and ``turns``, the repaired ones.
    All numbers add up over the pieces of a conversation.

    Rows are taken by turn, null turns first, then by role and text. Null roles and texts count as empty, roles other than
    system, user and assistant never fit. Null conversations form one. An empty table gives an empty result; other columns
    play no part.
    """
    spark = rows.sparkSession
    empty = F.lit("")
    # Inside a struct a null is a value like any other, so that joins find it.
    own = rows.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), empty).alias("role"),
                      F.coalesce(F.col(text_col), empty).alias("text"))
    pieces = materialize(cut_pieces(own, piece_rows), spark, "conversations")
    count = lambda letters: F.char_length(F.regexp_replace("marks", f"[^{letters}]", "")).cast("long")
    both = pieces.where("whole").union(repair_split(pieces.where("not whole")))
    return both.select(
        F.col("conv.id").alias(conv_col), "part", "no", "whole", "gaps", count("B").alias("blank"), count("D").alias("duplicate"),
        count("SUAX").alias("truncated"), "illegal", "cost", "audit", "turns",
    )


SUMS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def conversation_reports(pieces: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`: its faults, ``cost``, ``audit`` and ``repaired_sha256``.

    The digest is that of all repaired turns as ``role:text``, joined by line feeds. As a digest needs its text in order, a
    conversation of several pieces streams through one task, piece by piece.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    columns = [F.col(conv_col), *SUMS, "audit"]
    short = pieces.where("whole").select(*columns, F.sha2(lines, 256).alias("repaired_sha256"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, now = [conv_col, *SUMS, "audit", "repaired_sha256"], None

        def report() -> pa.RecordBatch:
            row = now | {"audit": "".join(now["audit"]), "repaired_sha256": now["digest"].hexdigest()}
            return pa.RecordBatch.from_pylist([{n: row[n] for n in names}], schema)

        for batch in batches:
            for i in range(batch.num_rows):
                piece = batch.slice(i, 1).to_pylist()[0]
                if now is None or now[conv_col] != piece[conv_col]:
                    if now is not None:
                        yield report()
                    now = {conv_col: piece[conv_col], "audit": [], "digest": hashlib.sha256(), "any": False, **dict.fromkeys(SUMS, 0)}
                for name in SUMS:
                    now[name] += piece[name]
                now["audit"].append(piece["audit"])
                if piece["size"]:
                    now["digest"].update(("\n" * now["any"] + piece["lines"]).encode())
                    now["any"] = True
        if now is not None:
            yield report()

    schema = to_arrow_schema(short.schema)
    long = pieces.where("not whole").select(*columns, "part", "no", lines.alias("lines"), F.size("turns").alias("size"))
    long = long.repartition(conv_col).sortWithinPartitions(conv_col, "part", "no").mapInArrow(run, short.schema)
    return short.union(long)
