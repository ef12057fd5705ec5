"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn. Turns can be kept, given another role or deleted, and empty
turns can be inserted, each at a cost. The cheapest way through the lattice of turns
and states comes from a bidirectional Dijkstra search: a forward and a reverse heap
meet, all crossings of equal cost are finished, and the one whose letters for the edits
come first in ASCII order is taken.

Turns are numbered in the order of a distributed sort and cut into segments of bounded
length. For each segment the search gives the cheapest way between any two states, and a
conversation of several segments joins these in order, so no task holds all texts or searches
all turns of a long conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.llm.common import SPACE, materialize

# States, named by the last turn so far.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (START, ASSISTANT)
NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), ASSISTANT: (USER, "user"), USER: (ASSISTANT, "assistant")}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SEGMENT = 512

Node = tuple[int, int]
Way = tuple[int, str]
Step = tuple[Node, int, str]


def steps(turns: str, node: Node) -> Iterator[Step]:
    """``(node, cost, letter)`` after each edit possible at ``node``, which tells how
    many turns are done and the state after them.

    ``turns`` has a letter for each turn: the initial of its role, a capital if its text
    is cut off, or ``-`` if it must go.
    """
    done, state = node
    following = NEXT[state][0]
    if done < len(turns):
        turn = turns[done]
        yield (done + 1, state), DELETE, "D"
        if turn != "-":
            extra = CUT_OFF if turn.isupper() else 0
            if turn.lower() == NEXT[state][1][0]:
                yield (done + 1, following), extra, "K"
            elif turn.lower() == "s" and state == START:
                yield (done + 1, SYSTEM), extra, "K"
            yield (done + 1, following), REROLE + extra, "R"
    yield (done, following), INSERT, "I"


class _Search:
    """One of the two heaps, with the best way known to each node.

    At equal cost, nodes are taken in the order in which free edits lead from one to
    the next, so a node's way is final once it is taken.
    """

    def __init__(self, start: Node, sign: int):
        self.sign, self.best, self.taken = sign, {start: (0, "")}, set()
        self.heap = [(0, sign * start[0], start)]

    def offer(self, node: Node, way: Way) -> None:
        if node not in self.best or way < self.best[node]:
            self.best[node] = way
            heapq.heappush(self.heap, (way[0], self.sign * node[0], node))

    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.taken:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def take(self) -> Node:
        node = heapq.heappop(self.heap)[2]
        self.taken.add(node)
        return node


@lru_cache(maxsize=50_000)
def cheapest(turns: str, start: int, goal: int) -> Way | None:
    """Cost and letters of the cheapest edits of ``turns`` that lead from one state to
    another, the first in ASCII order among equally cheap ones; None if there are none."""
    back: dict[Node, list[Step]] = {}
    for node in ((done, state) for done in range(len(turns) + 1) for state in range(4)):
        for after, cost, letter in steps(turns, node):
            back.setdefault(after, []).append((node, cost, letter))
    ahead, behind = _Search((0, start), 1), _Search((len(turns), goal), -1)
    least = 0 if not turns and start == goal else float("inf")
    # Ways that cost as much as the best crossing so far may still cross elsewhere.
    while (bound := ahead.least() + behind.least()) <= least and bound < float("inf"):
        forward = ahead.least() <= behind.least()
        near, far = (ahead, behind) if forward else (behind, ahead)
        node = near.take()
        spent, letters = near.best[node]
        for other, cost, letter in steps(turns, node) if forward else back.get(node, []):
            near.offer(other, (spent + cost, letters + letter if forward else letter + letters))
            if other in far.best:
                least = min(least, near.best[other][0] + far.best[other][0])
    met = [(ahead.best[n][0] + behind.best[n][0], ahead.best[n][1] + behind.best[n][1]) for n in ahead.best.keys() & behind.best.keys()]
    return min(met, default=None)


def _ordered(turns: DataFrame, present: Column) -> DataFrame:
    """Present turns by conversation, turn, role and text with a rising number ``row``,
    which has gaps only between conversations' ends and parts of the sort. What isn't
    present comes last in its conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", (~present).alias("absent"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", "absent", "turn", "role", "text"]
    return materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "ordered-turns"
    )


def _faults(ordered: DataFrame) -> DataFrame:
    """``(conv_id, row, absent, turn, initial, fault)`` with the first fault of each turn:
    ``blank``, ``duplicate`` of an earlier one, or ``truncated``."""
    words = F.regexp_replace("text", f"[{SPACE}]+$", "")
    marked = ordered.select(
        "conv_id", "row", "absent", "turn", "role", F.unhex(F.md5("text")).alias("digest"), (words == "").alias("blank"),
        (~F.right(words, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x").alias("initial"),
    )
    first = marked.where("NOT absent AND NOT blank").groupBy("conv_id", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return marked.join(first, "row", "left").select("conv_id", "row", "absent", "turn", "initial", F.when(~F.col("absent"), fault).alias("fault"))


def _segments(faults: DataFrame) -> DataFrame:
    """``(conv_id, at, last, first_row, illegal, turns)``: segments of each conversation
    in order, with their turns as ``steps`` reads them."""
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    shown = lambda c: F.when(F.col("absent"), "").otherwise(c)
    cut = faults.groupBy("conv_id", F.floor(F.col("row") / SEGMENT).alias("segment")).agg(
        F.min("row").alias("first_row"),
        F.sort_array(F.collect_list(F.struct("row", shown(letter).alias("letter"), shown(F.col("initial")).alias("initial")))).alias("turns"),
    ).select("conv_id", "first_row", *(F.array_join(F.col(f"turns.{c}"), "").alias(c) for c in ("letter", "initial")))
    inside = Window.partitionBy("conv_id")
    order = inside.orderBy("first_row")
    initials = F.concat(F.coalesce(F.lag(F.right("initial", F.lit(1))).over(order), F.lit("")), F.col("initial"))
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    numbered = cut.select(
        "conv_id", "first_row", F.col("letter").alias("turns"), initials.alias("initials"),
        (F.row_number().over(order) - 1).alias("at"), (F.count("*").over(inside) - 1).alias("last"),
    )
    return numbered.withColumn("illegal", F.greatest(F.char_length("initials") - 1, F.lit(0)) - legal)


def _find_edits(segments: DataFrame) -> DataFrame:
    """``(conv_id, at, cost, letters, position, rows, roles)``: the edits of each segment,
    whose repaired turns start at ``position``. Each of these has the ``row`` it comes
    from or null, and its new role or null; ``cost`` is the conversation's, at its first segment."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, at, last, first_row, turns in batch.itertuples(index=False):
                for start in range(4) if at else (START,):
                    for goal in range(4) if at < last else SOUND:
                        if way := cheapest(turns, start, goal):
                            out.append((conv_id, at, first_row, turns, start, goal, *way))
            yield pd.DataFrame(out, columns=["conv_id", "at", "first_row", "turns", "start", "goal", "cost", "letters"])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for conv_id, ways in groupby((r for b in batches for r in b.itertuples(index=False, name=None)), key=itemgetter(0)):
            out += _joined(conv_id, ways)
            if len(out) >= 1000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        yield pd.DataFrame(out, columns=columns)

    columns = ["conv_id", "at", "cost", "letters", "position", "rows", "roles"]
    # Ids as text, since pandas has no whole numbers beside nulls.
    found = segments.select(F.col("conv_id").cast("string"), "at", "last", "first_row", "turns").repartition("conv_id", "at").mapInPandas(
        search, "conv_id string, at int, first_row long, turns string, start int, goal int, cost long, letters string"
    )
    return materialize(found.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInPandas(
        join, "conv_id string, at int, cost long, letters string, position long, rows array<long>, roles array<string>"
    ), "turn-edits")


def _joined(conv_id: str | None, ways: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation's segments, chosen among the ``ways`` through each."""
    # For each state: cost, letters, and the chain of segments behind them.
    best: dict[int, tuple] = {START: (0, "", None)}
    for at, options in groupby(ways, key=itemgetter(1)):
        after: dict[int, tuple] = {}
        for _, _, row, turns, start, goal, cost, letters in options:
            if start in best:
                spent, before, chain = best[start]
                way = spent + cost, before + letters, (chain, at, row, turns, start, letters)
                if goal not in after or way[:2] < after[goal][:2]:
                    after[goal] = way
        best = after
    total, _, chain = min((best[s] for s in SOUND if s in best), key=itemgetter(0, 1))
    links = []
    while chain:
        chain, *link = chain
        links.append(link)
    position = 0
    for at, row, turns, state, letters in reversed(links):
        rows, roles = _written(row, turns, state, letters)
        yield conv_id, at, total if at == 0 else 0, letters, position, rows, roles
        position += len(rows)


def _written(row: int, turns: str, state: int, letters: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn left by the edits, the row it comes from and its new role, if any."""
    rows: list[int | None] = []
    roles: list[str | None] = []
    done = 0
    for letter in letters:
        if letter != "D":
            rows.append(None if letter == "I" else row + done)
            roles.append(None if letter == "K" else NEXT[state][1])
            state = SYSTEM if letter == "K" and turns[done] in "sS" else NEXT[state][0]
        done += letter != "I"
    return rows, roles


def repair_conversations(turns: DataFrame, present: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``turns(conv_id, turn, role, text)``, and its
    repaired turns as ``(conv_id, position, role, text)``.

    The report has ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault, ``illegal``
    neighbours, and the ``cost`` and letters (``audit``) of the cheapest edits: Keep, Rerole,
    Delete, Insert. Roles are told apart by their initials.

    Turns with the same number are taken by role and text, those without a number first. A null text
    is blank; a null role fits nowhere. Repeated rows are duplicates. Rows for which
    ``present`` is false only name their conversation, which may have no other. Null
    ids form one conversation; further columns are ignored; an empty table gives none.
    """
    id_type = turns.schema["conv_id"].dataType
    ordered = _ordered(turns, F.coalesce(F.lit(True) if present is None else present, F.lit(False)))
    faults = materialize(_faults(ordered), "turn-faults")
    segments = materialize(_segments(faults), "turn-segments")
    edits = _find_edits(segments).withColumn("conv_id", F.col("conv_id").cast(id_type))

    number = F.when(~F.col("absent"), F.col("turn"))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    # One letter for each turn, so a conversation's letters fit into a row.
    found = edits.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "letters")))["letters"], "").alias("audit")
    )
    illegal = segments.groupBy("conv_id").agg(F.sum("illegal").cast("long").alias("illegal"))
    same = lambda df: df.withColumnRenamed("conv_id", "id")
    report = counts
    for part in (illegal, found):
        report = report.join(same(part), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    report = report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = edits.select("conv_id", "position", F.posexplode(F.arrays_zip("rows", "roles")).alias("place", "turn")).select(
        "conv_id", (F.col("position") + F.col("place")).alias("position"), F.col("turn.rows").alias("row"), F.col("turn.roles").alias("new_role")
    )
    kept = left.where("row IS NOT NULL").join(ordered.select("row", "role", "text"), "row").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text"
    )
    inserted = left.where("row IS NULL").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(inserted)
