"""Chat formatting with the cheapest repair of a conversation's roles.

A legal conversation is an optional system turn, then user and assistant turns
in alternation, the user first. Dynamic programming over this automaton picks,
for every row, whether to keep it, to merge it into the turn before, to change
its role, or to insert an empty turn ahead of it. Costs of stretches combine by
(min, +) products, so a long conversation is repaired by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored

ROLES = ("system", "user", "assistant")
#: The role of the turn that may follow each state; the states are the start and the three roles.
_LEGAL = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
MERGE, RELABEL, INSERT = 1, 2, 3
_STATES = len(ROLES) + 1


def _steps(role: int) -> dict[tuple[int, int], tuple[int, str, tuple[int, ...]]]:
    """Cheapest way to place a row of a role (0 if unknown): (state before, after) -> (cost, action, inserted turns)."""
    found: dict[tuple[int, int], tuple[int, str, tuple[int, ...]]] = {}

    def offer(before: int, after: int, cost: int, action: str, inserted: tuple[int, ...] = ()) -> None:
        cost += RELABEL * (after != role)
        action = action if after == role else "relabel" if action == "keep" else f"{action}+relabel"
        if (before, after) not in found or cost < found[before, after][0]:
            found[before, after] = (cost, action, inserted)
    for before in range(_STATES):
        for after in range(1, _STATES):
            if (before, after) in _LEGAL:
                offer(before, after, 0, "keep")
            if before == after:
                offer(before, after, MERGE, "merge")
            for between in range(1, _STATES):
                if (before, between) in _LEGAL and (between, after) in _LEGAL:
                    offer(before, after, INSERT, "insert", (between,))
    return found


_STEPS = [_steps(role) for role in range(_STATES)]
_FAR = 1 << 40


def _costs(role: int) -> np.ndarray:
    costs = np.full((_STATES, _STATES), _FAR)
    for (before, after), step in _STEPS[role].items():
        costs[before, after] = step[0]
    return costs


_COSTS = np.array([_costs(role) for role in range(_STATES)])


def stretch_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a stretch of rows from every state before it to every state after it."""
    total = np.where(np.eye(_STATES, dtype=bool), 0, _FAR)
    for role in roles:
        total = np.minimum((total[:, :, None] + _COSTS[role][None]).min(1), _FAR)
    return total


def cheapest_path(roles: list[int], before: int = 0, after: int | None = None) -> list[int]:
    """The states after each row on a cheapest way from ``before`` to ``after`` (any state if None)."""
    cost, back = np.full(_STATES, _FAR), []
    cost[before] = 0
    for role in roles:
        options = cost[:, None] + _COSTS[role]
        back.append(options.argmin(0))
        cost = np.minimum(options.min(0), _FAR)
    state = int(cost.argmin()) if after is None else after
    path = []
    for choice in reversed(back):
        path.append(state)
        state = int(choice[state])
    return path[::-1]


def _number(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) + 1 if name in ROLES else 0


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, list]]]:
    """The rows of each conversation in a sorted partition."""
    at, rows = None, {}
    for batch in batches:
        columns = batch.to_pydict()
        names = list(columns)
        for row in zip(*columns.values(), strict=True):
            if row[0] != at or not rows:
                if rows:
                    yield at, rows
                at, rows = row[0], {n: [] for n in names}
            for name, value in zip(names, row, strict=True):
                rows[name].append(value)
    if rows:
        yield at, rows


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations: one row per input turn, in order of (conv_id, turn).

    Returns conv_id, turn, role (after the repair), action (keep, merge,
    relabel, insert or a mix), cost and rendered. The rendered texts of a
    conversation, joined in order of turn, are its chat text: each turn is
    "<|role|>", a line feed, its texts and line feeds. The summed costs are the
    least possible. Roles are read without case or outer spaces; a NULL or
    unknown role must be relabelled. A NULL text is empty. Rows that repeat
    another in all four columns count once; turns that share a number are
    ordered by role and text, NULL turns come first. A NULL conv_id is a
    conversation of its own. Other columns are ignored.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string")).distinct()
    # A range of (conv_id, turn, ...) per part splits long conversations; the stored part keeps rows in place.
    placed = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "turns")
    split = placed.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b")
    sorted_ = placed.repartitionById(parts, F.col("part")).sortWithinPartitions(*order)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in _stretches(batches):
            costs = stretch_costs([_number(r) for r in rows["role"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv], pa.int64()), pa.array([rows["part"][0]], pa.int32()),
                 pa.array([costs.ravel().tolist()], pa.list_(pa.int64()))], ["conv_id", "part", "costs"])
    # At most two conversations of a part go on in another, so there are few of these rows.
    cut = sorted_.join(F.broadcast(split.select(F.col("conv_id").alias("c"))), F.col("conv_id").eqNullSafe(F.col("c"))) \
        .drop("c").repartitionById(parts, F.col("part")).sortWithinPartitions(*order) \
        .mapInArrow(summarise, "conv_id long, part int, costs array<long>").collect()
    ends: dict[tuple[int | None, int], tuple[int, int]] = {}
    for conv in {r.conv_id for r in cut}:
        pieces = sorted((r.part, np.array(r.costs).reshape(_STATES, _STATES)) for r in cut if r.conv_id == conv)
        cost, back = np.where(np.arange(_STATES) == 0, 0, _FAR), []
        for _, costs in pieces:
            options = cost[:, None] + costs
            back.append(options.argmin(0))
            cost = options.min(0)
        state = int(cost.argmin())
        for (part, _), choice in zip(reversed(pieces), reversed(back), strict=True):
            ends[conv, part] = (int(choice[state]), state)
            state = int(choice[state])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["conv_id", "turn", "role", "action", "cost", "rendered"])
        for conv, rows in _stretches(batches):
            roles = [_number(r) for r in rows["role"]]
            before, after = ends.get((conv, rows["part"][0]), (0, None))
            for turn, text, role, state in zip(rows["turn"], rows["text"], roles, cheapest_path(roles, before, after), strict=True):
                cost, action, inserted = _STEPS[role][before, state]
                heads = "".join(f"<|{ROLES[i - 1]}|>\n\n" for i in inserted)
                heads += "" if action.startswith("merge") else f"<|{ROLES[state - 1]}|>\n"
                out.append((conv, turn, ROLES[state - 1], action, cost, f"{heads}{text or ''}\n"))
                before = state
            if len(out) >= 10_000:
                yield flush()
                out.clear()
        yield flush()
    return sorted_.mapInArrow(repair, "conv_id long, turn long, role string, action string, cost int, rendered string")
