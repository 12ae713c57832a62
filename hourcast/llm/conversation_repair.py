"""Repair conversations whose turns are damaged, by the cheapest edits.

A sound conversation may begin with a system turn, then user and assistant take
turns, the assistant last.  A turn is *blank* without any visible character, a
*duplicate* if its role and text came earlier, and *truncated* if its last
visible character doesn't end a sentence.  Edits keep a turn, give it the role
user or assistant, delete it, or insert an empty one.

A conversation is worked through as a chain of small cost tables, one per turn,
from each of four states (what came last) to each other.  Products of 2, 4, 8,
... neighbours give the cheapest way from every turn to the end, so a long
conversation takes few steps.  The edits on cheapest ways then form a graph.
They are ranked by their first letter, then by the first 2, 4, 8, ... letters
of what follows, each time from the ranks of half the length at both ends of a
doubled pointer.  The least rank starts the repair, and the pointers lead
through it.

Turns are numbered in one sort by conversation and time, and cut into pieces of
bounded size.  A conversation may lie in many pieces: their cost tables are
combined first, then every piece is repaired on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hourcast.session import cut_lineage

#: Turns that one piece holds at most, a power of two.
PIECE = 1 << 15

WHITE = " \t\n\x0b\x0c\r"
RENAME, DELETE, INSERT, CUT = 1, 2, 5, 5
NEVER = 1 << 40

# States: nothing yet, after system, after user, after assistant.
_ROLE = ["user", "user", "assistant", "user"]  # whose turn it is
_NEXT = np.array([2, 2, 3, 2])
_COMPLETE = np.array([0, NEVER, NEVER, 0])
_KEEP = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])  # by state and initial: other, s, u, a
_LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)


def _insertions() -> np.ndarray:
    cost = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for state in range(4):
        at, paid = _NEXT[state], INSERT
        while paid < cost[state, at]:
            cost[state, at] = paid
            at, paid = _NEXT[at], paid + INSERT
    return cost


_INSERTIONS = _insertions()


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cheapest ways through ``a`` and then ``b``, both tables from state to state."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(axis=-2), NEVER)


class Graph:
    """The turns of one piece of the table, with all edits that each allows.

    ``initial`` is 1, 2 or 3 for s, u and a, ``lost`` says which turns must go,
    ``cut`` which are truncated, and ``starts`` where each conversation begins.
    """

    def __init__(self, initial: np.ndarray, lost: np.ndarray, cut: np.ndarray, starts: np.ndarray):
        n, self.starts = len(initial), starts
        self.stops = np.append(starts[1:], n)
        self.extra = CUT * cut.astype(np.int64)
        self.lost = lost
        self.kept_as = np.where(lost[:, None], -1, _KEEP[:, initial].T)
        step = np.full((n, 4, 4), NEVER)
        turn, state = np.indices((n, 4))
        step[turn, state, _NEXT] = np.where(lost[:, None], NEVER, RENAME + self.extra[:, None])
        kept = self.kept_as >= 0
        step[turn[kept], state[kept], self.kept_as[kept]] = self.extra[turn[kept]]
        step[:, range(4), range(4)] = DELETE
        self.ways = _then(_INSERTIONS, step)
        stop_of = np.repeat(self.stops, self.stops - starts)
        width = 1
        while width < (self.stops - starts).max(initial=0):
            first = np.flatnonzero(np.arange(n) + width < stop_of)
            self.ways[first] = _then(self.ways[first], self.ways[first + width])
            width *= 2

    def repair(self, entry: np.ndarray, after: np.ndarray, last: np.ndarray):
        """The least of the cheapest lists of edits for each conversation.

        ``entry`` is the state that it begins in, ``after`` what remains to pay
        from each state behind its turns here, and ``last`` whether it ends
        here.  Returns the edits in order (conversation, turn, state before,
        letter), and the state that each conversation is left in.
        """
        n, parts = len(self.lost), len(self.starts)
        place = np.arange(n) + np.repeat(np.arange(parts), self.stops - self.starts)  # each part has one more place, its end
        end = self.stops + np.arange(parts)
        cost = np.empty((n + parts, 4), dtype=np.int64)
        cost[end] = after
        cost[place] = (self.ways + np.repeat(after, self.stops - self.starts, axis=0)[:, None, :]).min(axis=2)

        # All edits on cheapest ways: where each starts, its letter, where it leads to.  A node is a place and a state.
        edits = []
        row, state = np.indices((n, 4))
        at = place[row]

        def add(letter, at, state, to, to_state, price):
            best = (cost[at, state] == price + cost[to, to_state]) & (cost[at, state] < NEVER)
            edits.append((at[best] * 4 + state[best], np.full(best.sum(), letter), to[best] * 4 + to_state[best]))

        add(0, at, state, at + 1, state, DELETE)
        add(1, at, state, at, _NEXT[state], INSERT)
        closing, closing_state = np.repeat(end[last], 4), np.tile(np.arange(4), int(last.sum()))
        add(1, closing, closing_state, closing, _NEXT[closing_state], INSERT)
        kept = self.kept_as >= 0
        add(2, at[kept], state[kept], at[kept] + 1, self.kept_as[kept], self.extra[row[kept]])
        named = ~self.lost[row]
        add(3, at[named], state[named], at[named] + 1, _NEXT[state[named]], RENAME + self.extra[row[named]])
        source, letter, target = (np.concatenate(column) for column in zip(*edits))

        order = np.lexsort((letter, source))
        source, letter, target = source[order], letter[order], target[order]
        first = np.searchsorted(source, np.arange(4 * (n + parts) + 1))
        stop = len(source)  # stands for the end of a repair, and ranks before every edit
        # From one place no two edits share a letter, so the least letter decides which edit follows.
        follows = np.where(first[target] < first[target + 1], first[target], stop)
        rank, pointers = np.append(letter + 1, 0), [np.append(follows, stop)]
        while (pointers[-1] < stop).any():
            doubled = pointers[-1]
            rank = np.unique(rank * (stop + 5) + rank[doubled], return_inverse=True)[1]
            pointers.append(doubled[doubled])

        entries = (self.starts + np.arange(parts)) * 4 + entry
        width = first[entries + 1] - first[entries]
        begin = np.full(parts, stop)
        for choice in range(4):
            option = np.where(choice < width, first[entries] + choice, stop)
            begin = np.where((option < stop) & ((begin == stop) | (rank[option] < rank[begin])), option, begin)
        path, steps, owner = begin, np.zeros(parts, dtype=np.int64), np.arange(parts)
        for level in reversed(range(len(pointers))):
            path, steps = np.concatenate((path, pointers[level][path])), np.concatenate((steps, steps + (1 << level)))
            owner = np.concatenate((owner, owner))
            path, steps, owner = path[path < stop], steps[path < stop], owner[path < stop]
        order = np.lexsort((steps, owner))
        path, owner = path[order], owner[order]
        left = entry.copy()
        ends = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)) if len(owner) else np.zeros(0, dtype=np.int64)
        left[owner[ends]] = target[path[ends]] % 4
        return owner, source[path] // 4 - owner, source[path] % 4, letter[path], left


_PAID = np.minimum((_INSERTIONS + _COMPLETE).min(axis=1), NEVER)


def _digest(text: Column) -> list[Column]:
    """128 bits that stand for a text where the text itself would be much to move."""
    return [F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")]


def number_turns(turns: DataFrame) -> DataFrame:
    """Equal turns of ``turns`` (conversation, turn, role, text) as one row, numbered in order, with their faults.

    ``place`` grows by conversation, turn, role and text.
    """
    seen = F.rtrim("text", F.lit(WHITE))
    fault = F.when(seen == "", "blank").when(~F.right(seen, F.lit(1)).isin(*".!?"), "cut").otherwise("")
    keys = ["conversation", "turn", "role", "start", "a", "b"]
    known = turns.select("conversation", "turn", "role", F.substring("text", 1, 64).alias("start"), *_digest(F.col("text")), fault.alias("fault"))
    alike = known.groupBy(*keys, "fault").agg(F.count(F.lit(1)).alias("copies"))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    again = alike.groupBy("conversation", "role", "a", "b").agg(F.count(F.lit(1)).alias("times"), F.min(when).alias("first"))
    again = again.filter("times > 1").select(*[F.col(c).alias(f"{c}_") for c in ("conversation", "role", "a", "b")], "first")
    same = F.col("conversation").eqNullSafe(F.col("conversation_"))
    for column in ("role", "a", "b"):
        same = same & (F.col(column) == F.col(f"{column}_"))
    repeat = F.coalesce(when > F.col("first"), F.lit(False))
    marked = alike.join(again, same, "left").select(*keys, "fault", "copies", repeat.alias("repeat"))
    numbered = marked.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    return cut_lineage(
        numbered.select(
            "conversation",
            "turn",
            "role",
            "a",
            "b",
            "copies",
            "place",
            # A piece never reaches beyond a partition, as these begin at multiples of 2^33.
            F.floor(F.col("place") / PIECE).alias("piece"),
            F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit("sua"), F.substring("role", 1, 1))).alias("initial"),
            (F.col("repeat") | (F.col("fault") == "blank")).alias("lost"),
            (F.col("fault") == "cut").alias("cut"),
            (F.col("fault") == "blank").alias("blank"),
        )
    )


def _graph(rows: pa.Table) -> tuple[pa.Table, Graph]:
    """Rows of one piece in order, and their graph; a conversation's rows lie together."""
    rows = rows.sort_by("place")
    names = rows["conversation"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    columns = [rows[c].to_numpy() for c in ("initial", "lost", "cut")]
    return rows, Graph(*columns, starts)


def _borders(numbered: DataFrame) -> DataFrame:
    """For conversations in several pieces: the state that each piece begins in, what remains to pay after it, and whether it is the last."""
    kind = numbered.schema["conversation"].dataType.simpleString()
    spread = numbered.groupBy("conversation").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).filter("low < high")
    parts = cut_lineage(numbered.join(spread.withColumnRenamed("conversation", "name"), F.col("conversation").eqNullSafe(F.col("name"))).drop("name", "low", "high"))

    def tables(rows: pa.Table) -> pa.Table:
        rows, graph = _graph(rows)
        first = rows.take(graph.starts).select(["conversation", "piece"])
        return first.append_column("ways", pa.array(list(graph.ways[graph.starts].reshape(-1, 16))))

    def remaining(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces, after, paid = pieces.sort_values("piece", ascending=False), [], _PAID
        for ways in pieces["ways"]:
            after.append(paid)
            paid = np.minimum((np.reshape(ways, (4, 4)) + paid).min(axis=1), NEVER)
        return pieces[["conversation", "piece"]].assign(after=after, last=[i == 0 for i in range(len(after))])

    def exits(rows: pa.Table) -> pa.Table:
        rows, graph = _graph(rows)
        first = rows.take(graph.starts)
        after, last = np.array(first["after"].to_pylist()), first["last"].to_numpy()
        left = [graph.repair(np.full(len(first), state), after, last)[-1] for state in range(4)]
        return first.select(["conversation", "piece", "after", "last"]).append_column("left", pa.array(list(np.stack(left, axis=1))))

    def entries(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces, states = pieces.sort_values("piece"), [0]
        for left in pieces["left"]:
            states.append(int(left[states[-1]]))
        return pieces[["conversation", "piece", "after", "last"]].assign(entry=states[:-1])

    where = f"conversation {kind}, piece bigint"
    ways = parts.groupBy("piece").applyInArrow(tables, f"{where}, ways array<bigint>")
    paid = ways.groupBy("conversation").applyInPandas(remaining, f"{where}, after array<bigint>, last boolean")
    left = _with_borders(parts, paid).groupBy("piece").applyInArrow(exits, f"{where}, after array<bigint>, last boolean, left array<bigint>")
    return left.groupBy("conversation").applyInPandas(entries, f"{where}, after array<bigint>, last boolean, entry bigint")


def _with_borders(numbered: DataFrame, borders: DataFrame) -> DataFrame:
    named = borders.withColumnsRenamed({"conversation": "name", "piece": "part"})
    same = (F.col("piece") == F.col("part")) & F.col("conversation").eqNullSafe(F.col("name"))
    return numbered.join(named, same, "left").drop("name", "part")


def _mend(rows: pa.Table) -> pa.Table:
    """All repairs in one piece: a row per conversation, with its turns after the repair."""
    rows, graph = _graph(rows)
    first = rows.take(graph.starts)
    entry = first["entry"].fill_null(0).to_numpy()
    after = np.array([_PAID if paid is None else paid for paid in first["after"].to_pylist()])
    owner, row, state, letter, _ = graph.repair(entry, after, first["last"].fill_null(True).to_numpy())
    copies = rows["copies"].to_numpy()
    cost = np.array([DELETE, INSERT, 0, RENAME])[letter]
    cost[letter >= 2] += graph.extra[row[letter >= 2]]
    # Equal turns after the first go too.
    more = np.where(letter == 1, 0, np.append(copies, 1)[row] - 1)
    paid = np.bincount(owner, cost + DELETE * more, minlength=len(first)).astype(np.int64)
    audits = np.insert(_LETTERS[letter], np.repeat(np.arange(len(letter)) + 1, more), _LETTERS[0])
    ends = np.cumsum(np.bincount(owner, 1 + more, minlength=len(first)).astype(np.int64))
    audit = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(audits))

    initial = rows["initial"].to_numpy()
    sound = np.isin(initial[:-1] * 4 + initial[1:], (1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2))
    broken = np.append(False, ~sound).astype(np.int64)
    broken[graph.starts] = 0
    illegal = np.add.reduceat(broken + copies - 1, graph.starts)

    stays = letter > 0
    new, at = letter[stays] == 1, np.minimum(row[stays], len(initial) - 1)
    given = pa.array(np.array(_ROLE)[state[stays]])
    old = rows["role"].combine_chunks().take(pa.array(at))
    fields = {
        "place": pa.array(rows["place"].to_numpy()[at] + (row[stays] > at)),
        "step": pa.array(np.flatnonzero(stays)),
        "role": pc.if_else(pa.array(letter[stays] == 2), old, given),
        "old_role": pc.if_else(pa.array(new), pa.scalar(None, old.type), old),
        "a": pa.array(rows["a"].to_numpy()[at], mask=new),
        "b": pa.array(rows["b"].to_numpy()[at], mask=new),
    }
    offsets = np.searchsorted(owner[stays], np.arange(len(first) + 1)).astype(np.int32)
    turns = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))
    out = first.select(["conversation", "piece"])
    for name, column in (
        ("audit", audit.cast(pa.string())),
        ("cost", pa.array(paid)),
        ("illegal", pa.array(illegal)),
        ("first", pa.array(initial[graph.starts])),
        ("final", pa.array(initial[graph.stops - 1])),
        ("turns", turns),
    ):
        out = out.append_column(name, column)
    return out


def repair(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns after the repair.

    The report counts missing turn numbers (``gaps``), ``blank``, ``duplicate``
    and ``truncated`` turns, a turn's first fault only, and neighbours whose
    roles can't follow each other (``illegal``).  ``audit`` has the initial of
    every edit (keep, rename, delete, insert), the least by ASCII of the
    cheapest repairs, and ``cost`` what they cost.

    The repaired turns have ``conversation``, ``place`` and ``step``, by which
    they are ordered, ``role`` and ``text``.  Conversations without a turn that
    stays have none.  All turns of a conversation lie in one partition.

    Turns are taken by number, those without one first, then by role and text.
    A null role or text counts as empty; a turn without a role can't be kept as
    it is.  Turns without a conversation form one.
    """
    columns = [F.col(conversation).alias("conversation"), F.col(turn).alias("turn")]
    turns = turns.select(*columns, F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    numbered = number_turns(turns)
    kind = turns.schema["conversation"].dataType.simpleString()
    edit = "array<struct<place: bigint, step: bigint, role: string, old_role: string, a: bigint, b: bigint>>"
    schema = f"conversation {kind}, piece bigint, audit string, cost bigint, illegal bigint, first int, final int, turns {edit}"
    mended = cut_lineage(_with_borders(numbered, cut_lineage(_borders(numbered))).groupBy("piece").applyInArrow(_mend, schema))
    return _report(numbered, mended), _repaired(turns, mended)


def _report(numbered: DataFrame, mended: DataFrame) -> DataFrame:
    faults = numbered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - (~F.col("lost")).cast("int"))).alias("duplicate"),
        F.sum((F.col("cut") & ~F.col("lost")).cast("bigint")).alias("truncated"),
    )
    parts = F.array_sort(F.collect_list(F.struct("piece", "audit", "first", "final")))
    whole = mended.groupBy(F.col("conversation").alias("name")).agg(F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"), parts.alias("parts"))
    between = F.zip_with(
        F.expr("slice(parts, 1, size(parts) - 1)"),
        F.expr("slice(parts, 2, size(parts))"),
        lambda a, b: (~(a["final"] * 4 + b["first"]).isin(6, 11, 14)).cast("bigint"),
    )
    return faults.join(whole, F.col("conversation").eqNullSafe(F.col("name"))).select(
        "conversation",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + F.aggregate(between, F.lit(0).cast("bigint"), lambda n, one: n + one)).alias("illegal"),
        "cost",
        F.array_join(F.col("parts.audit"), "").alias("audit"),
    )


def _repaired(turns: DataFrame, mended: DataFrame) -> DataFrame:
    edits = mended.select("conversation", F.inline("turns"))
    new = F.col("a").isNull()
    edits = edits.select(
        "conversation",
        F.coalesce("old_role", F.lit("")).alias("old_role"),
        F.when(new, F.col("place")).otherwise(F.col("a")).alias("a"),
        F.when(new, F.col("step")).otherwise(F.col("b")).alias("b"),
        F.struct("place", "step", "role").alias("edit"),
        F.when(new, "").alias("text"),
    )
    texts = turns.select("conversation", F.col("role").alias("old_role"), *_digest(F.col("text")), F.lit(None).cast(edits.schema["edit"].dataType).alias("edit"), "text")
    # Both are dealt by conversation once, which the windows and the order of the turns then use.
    both = edits.unionByName(texts).repartition("conversation")
    same = Window.partitionBy("conversation", "old_role", "a", "b").orderBy(F.col("text").isNull())
    edit = F.max("edit").over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.select("conversation", "text", edit.alias("edit"), F.row_number().over(same).alias("n"))
    kept = found.filter(F.col("edit").isNotNull() & F.col("text").isNotNull() & (F.col("n") == 1))
    return kept.select("conversation", "edit.*", "text")


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, written as lines of ``role:text``, in lowercase hex: conversation, sha256.

    Turns are hashed as they pass, so a conversation may be of any length.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, names, found = None, None, [], []
        for batch in batches:
            for name, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or name != now:
                    if digest is not None:
                        names.append(now)
                        found.append(digest.hexdigest())
                    now, digest = name, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
        if digest is not None:
            names.append(now)
            found.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(found, pa.string())], names=["conversation", "sha256"])

    field = repaired.schema["conversation"]
    kind = to_arrow_type(field.dataType)
    ordered = repaired.sortWithinPartitions("conversation", "place", "step")
    lines = ordered.select("conversation", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(hashed, f"conversation {field.dataType.simpleString()}, sha256 string")
