"""Repairs the structure of conversations: an optional system turn, then user and assistant in turn.

Blank and repeated turns must go. Every other turn is kept, given another role or deleted,
and empty turns may be inserted, at the least total cost. A conversation is in one of four
states: nothing said yet, or the system, the user or the assistant spoke last. So what any
stretch of turns costs is a table of four by four states, and neighbouring tables combine.

The cheapest repair is found by Hirschberg's divide and conquer. Cost vectors run forward
from the start and backward from the end of a stretch and meet in its middle. Of the states
where they add up to the least cost, the one with the alphabetically least edits so far is
crossed, and both halves are solved in the same way. Memory grows with the stretch, not with
a table of all turns by all states. Long conversations are cut into pieces of bounded size:
tables of pieces combine over several levels, crossings are then dealt down to the pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from fleetcast.llm.common import WorkTables, group_name, prepare, row_digest

#: A piece has up to ``2 ** PIECE_BITS`` turns; up to ``2 ** FAN_BITS`` pieces combine at once.
PIECE_BITS = 12
FAN_BITS = 10

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: White space, and the signs that end a whole text.
BLANKS, STOPS = " \t\n\v\f\r", ".!?"

START, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak in each state, and the state after that.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: Inserted turns that complete a conversation that ends in each state.
TAILS = {START: "", SYSTEM: "UA", USER: "A", ASSISTANT: ""}
#: Letters of edits as reported. ``U``/``A`` insert a user or assistant turn, ``u``/``a`` change the role.
LETTERS = ("UAua", "IIRR")


def audit(edits: str) -> str:
    return edits.translate(str.maketrans(*LETTERS))


@lru_cache
def turn_table(symbol: str) -> tuple:
    """Cheapest edits of one turn: ``table[before][after]`` is (cost, audit, edits), or None.

    The symbol is ``d`` for a turn that must go, else the initial of its role (``x`` for
    other roles), in upper case if its text is truncated. Insertions come before the turn.
    """
    table = []
    for before in range(4):
        best: dict[int, tuple] = {}
        state, inserted = before, ""
        for _ in range(4):
            cost = INSERT * len(inserted)
            options = [(cost + DELETE, "D", state)]
            if symbol != "d":
                kept = cost + TRUNCATED * symbol.isupper()
                options += [(kept + REROLE, who, after) for who, after in NEXT[state].items() if who != "s"]
                options += [(kept, "K", after) for who, after in NEXT[state].items() if who == symbol.lower()]
            for total, edit, after in options:
                found = (total, audit(inserted + edit), inserted + edit)
                best[after] = min(best.get(after, found), found)
            who = "a" if state == USER else "u"
            state, inserted = NEXT[state][who], inserted + who.upper()
        table.append(tuple(best.get(after) for after in range(4)))
    return tuple(table)


def table_of(item) -> tuple:
    return turn_table(item) if isinstance(item, str) else item


@lru_cache(maxsize=1 << 16)
def forward(front: tuple, item) -> tuple[tuple, int]:
    """Extend the cheapest ways into each state by one turn or stretch.

    A front holds (cost, rank) per state, or None. Ranks order the ways by their edits; they
    never tie, as two ways into different states differ in some edit. Returns the new front,
    its least cost taken off, and that cost.
    """
    table, ways = table_of(item), []
    for after in range(4):
        ways.append(min(((way[0] + step[0], way[1], step[1]) for way, row in zip(front, table)
                         if way and (step := row[after])), default=None))
    least = min(way[0] for way in ways if way)
    order = sorted(way[1:] for way in ways if way)
    return tuple(way and (way[0] - least, order.index(way[1:])) for way in ways), least


@lru_cache(maxsize=1 << 16)
def backward(rest: tuple, item) -> tuple:
    """Cost from each state through one turn or stretch to the end, up to a constant."""
    costs = [min((step[0] + after for step, after in zip(row, rest) if step and after is not None), default=None)
             for row in table_of(item)]
    least = min(c for c in costs if c is not None)
    return tuple(c if c is None else c - least for c in costs)


def only(state: int, value) -> tuple:
    return tuple(value if s == state else None for s in range(4))


def sweep(items, entry: int) -> tuple[tuple, int]:
    front, total = only(entry, (0, 0)), 0
    for item in items:
        front, more = forward(front, item)
        total += more
    return front, total


def best_end(front: tuple) -> int:
    """State to end a conversation in, with the cost of completing it."""
    return min((way[0] + INSERT * len(TAILS[s]), way[1], s) for s, way in enumerate(front) if way)[2]


def crossings(items, entry: int, end: int) -> list[int]:
    """State after each item on the cheapest way from ``entry`` to ``end``."""
    states = [end] * len(items)
    open_ = [(0, len(items), entry, end)]
    while open_:
        low, high, entry, end = open_.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        front, _ = sweep(items[low:middle], entry)
        rest = only(end, 0)
        for item in reversed(items[middle:high]):
            rest = backward(rest, item)
        at = min((way[0] + cost, way[1], s) for s, (way, cost) in enumerate(zip(front, rest))
                 if way and cost is not None)[2]
        states[middle - 1] = at
        open_ += [(low, middle, entry, at), (middle, high, at, end)]
    return states


def stretch_table(items) -> list[int]:
    """Costs and ranks of a stretch as 32 numbers; -1 where no way leads."""
    ways = [(way and (way[0] + total, way[1])) or (-1, -1) for entry in range(4)
            for front, total in [sweep(items, entry)] for way in front]
    return [n for way in ways for n in way]


def unpacked(numbers) -> tuple:
    ways = [None if c < 0 else (int(c), int(r)) for c, r in zip(numbers[::2], numbers[1::2])]
    return tuple(tuple(ways[i:i + 4]) for i in range(0, 16, 4))


@F.pandas_udf(ArrayType(LongType()))
def piece_tables(symbols: pd.Series) -> pd.Series:
    return symbols.map(stretch_table)


@F.pandas_udf(ArrayType(LongType()))
def joint_tables(parts: pd.Series) -> pd.Series:
    return parts.map(lambda tables: stretch_table([unpacked(t) for t in tables]))


@F.pandas_udf(IntegerType())
def best_ends(tables: pd.Series) -> pd.Series:
    return tables.map(lambda t: best_end(unpacked(t)[START]))


@F.pandas_udf(ArrayType(IntegerType()))
def part_states(parts: pd.Series, entry: pd.Series, end: pd.Series) -> pd.Series:
    """Entry state of the first part, then the state after each part."""
    return pd.Series([[a, *crossings([unpacked(t) for t in tables], a, b)] for tables, a, b in zip(parts, entry, end)])


@F.pandas_udf(ArrayType(StringType()))
def turn_edits(symbols: pd.Series, entry: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    """Edits of each turn of a piece; without ``end``, the piece is a whole conversation."""
    out = []
    for turns, state, goal, tail in zip(symbols, entry, end, last):
        goal = best_end(sweep(turns, state)[0]) if pd.isna(goal) else int(goal)
        edits = []
        for symbol, after in zip(turns, crossings(turns, state, goal)):
            edits.append(turn_table(symbol)[state][after][2])
            state = after
        edits[-1] += TAILS[state] if tail else ""
        out.append(edits)
    return pd.Series(out)


def piece_bounds(pieces: DataFrame, tables: WorkTables, fan_bits: int) -> DataFrame:
    """``name, id, entry, end, last`` of each piece of the conversations that have several."""
    levels = [tables.put(pieces.select("name", "id", piece_tables("symbols").alias("table")))]
    while not levels[-1].groupBy("name").count().where("count > 1").isEmpty():
        grouped = levels[-1].groupBy("name", F.shiftright("id", fan_bits).alias("id")).agg(
            F.sort_array(F.collect_list(F.struct(F.col("id").alias("part"), "table"))).alias("parts"))
        levels.append(tables.put(grouped.withColumn("table", joint_tables("parts.table"))))
    bounds = levels[-1].select("name", "id", F.lit(START).alias("entry"), best_ends("table").alias("end"),
                               F.lit(True).alias("last"))
    for level in reversed(levels[1:]):
        states = (level.join(bounds, ["name", "id"])
                  .select("name", "last", "parts.part", part_states("parts.table", "entry", "end").alias("states")))
        bounds = tables.put(
            states.select("name", "last", "states", F.size("part").alias("n"), F.posexplode("part").alias("at", "id"))
            .select("name", "id", F.get("states", F.col("at")).alias("entry"), F.get("states", F.col("at") + 1).alias("end"),
                    (F.col("last") & (F.col("at") == F.col("n") - 1)).alias("last")))
    return bounds


def whole(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           piece_bits: int = PIECE_BITS, fan_bits: int = FAN_BITS) -> DataFrame:
    """Every turn with its fault and edit, and the inserted turns, in order of ``name, row, sub``.

    Columns: ``name`` and ``conversation`` (the id), ``row``, ``sub``, ``turn``, ``initial`` of the
    role found, ``fault`` (blank, duplicate, truncated or null), ``edit`` (K, R, D or I), and the
    repaired ``role`` and ``text``, both null for deleted turns. Inserted turns have only these.

    Turns are ordered by number, null first, then by role and digest. A null role or text counts
    as one space; turns without an id form one conversation. A turn repeats an earlier one if role
    and text are equal. Other columns are ignored. An empty table gives no rows.
    """
    spark = prepare(turns.sparkSession)
    tables = WorkTables(spark, "conversations")
    said = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        whole(role).alias("role"), whole(text).alias("text"))
    said = said.withColumn("name", group_name(F.col("conversation"))).withColumn(
        "digest", row_digest([F.col(c) for c in ("conversation", "role", "text")]))
    initial = F.substring("role", 1, 1)
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    light = tables.put(said.select(
        "name", "conversation", "turn", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(*STOPS), "truncated").alias("fault")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["name", "turn", "initial", "digest"]
    ranged = tables.put(light.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .withColumn("row", F.monotonically_increasing_id()))

    first = tables.put(ranged.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                       .where("n > 1").select("digest", "first"))
    fault = F.when((F.col("row") > F.col("first")) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(
        F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    judged = ranged.join(first, "digest", "left").withColumn("fault", fault)
    pieces = tables.put(
        judged.groupBy("name", F.shiftright("row", piece_bits).alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("row", "conversation", "turn", "initial", "fault", "digest",
                                                  symbol.alias("symbol")))).alias("turns"))
        .withColumn("symbols", F.array_join("turns.symbol", "")))
    several = tables.put(pieces.groupBy("name").count().where("count > 1").select("name"))
    bounds = piece_bounds(pieces.join(several, "name", "left_semi"), tables, fan_bits)
    edits = turn_edits("symbols", F.coalesce("entry", F.lit(START)), "end", F.coalesce("last", F.lit(True)))
    steps = tables.put(
        pieces.join(bounds, ["name", "id"], "left").select("name", "turns", edits.alias("edits"))
        .select("name", F.explode(F.arrays_zip("turns", "edits")).alias("t"))
        .select("name", "t.turns.*", F.posexplode(F.split("t.edits", "(?<=.)(?=.)")).alias("sub", "step")))

    spoken = F.when(F.lower("step") == "u", "user").when(F.lower("step") == "a", "assistant")
    inserted = F.col("step").isin("U", "A")
    own = lambda c: F.when(~inserted, F.col(c)).alias(c)
    columns = ["name", "conversation", "row", "sub", own("turn"), own("initial"), own("fault"),
               F.translate("step", *LETTERS).alias("edit")]
    stays = F.col("step").isin("K", "u", "a")
    # Only the first of equal turns can stay, so each text goes to one row.
    texts = said.groupBy("digest").agg(F.any_value("role").alias("found"), F.any_value("text").alias("text"))
    kept = steps.where(stays).join(texts, "digest").select(*columns, F.coalesce(spoken, "found").alias("role"), "text")
    return kept.unionByName(steps.where(~stays).select(
        *columns, spoken.alias("role"), F.when(inserted, F.lit("")).alias("text")))


REPORT = ("conversation string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired_sha256 string")


class Report:
    """Running totals of one conversation; its texts only pass through the digest."""

    def __init__(self, name: str):
        self.name, self.audit, self.digest, self.lines = name, [], hashlib.sha256(), 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.cost = self.illegal = self.distinct = 0
        self.first = self.turn = self.initial = None

    def add(self, turn, initial, fault, edit, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.cost += TRUNCATED * (fault == "truncated")
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.turn:
            self.distinct += 1
            self.first = turn if self.first is None else self.first
            self.turn = turn

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else int(self.turn - self.first + 1 - self.distinct)
        return (self.name, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def report(repaired: DataFrame, ids: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per id in ``ids``: faults, cost, audit and digest of the repaired conversation.

    ``repaired`` comes from ``repair``. ``gaps`` counts missing turn numbers, ``illegal`` the
    neighbours that may not follow each other as found. An id without turns has zeros, an empty
    audit and the digest of nothing.
    """
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPORT.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for name, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.name != name:
                    done += [now.row()] if now else []
                    now = Report(name)
                now.add(*turn)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(now.row(), schema)], schema=schema)

    found = (repaired.repartition("name").sortWithinPartitions("name", "row", "sub")
             .select("name", "turn", "initial", "fault", "edit", "role", "text").mapInArrow(run, REPORT)
             .withColumnRenamed("conversation", "name"))
    counts = [c for c in found.columns if found.schema[c].dataType.typeName() == "long"]
    return (ids.select(conversation).distinct().withColumn("name", group_name(F.col(conversation)))
            .join(found, "name", "left")
            .select(conversation, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
