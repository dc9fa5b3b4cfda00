"""Positions and running totals inside groups of any size.

Rows are dealt over tasks by ranges of (group, order), so a group that holds a
large share of the table spans several tasks. Each task numbers and sums its own
rows; what a group had before a task's first row is then added from one small
record per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.names import unused
from tablelens.session import new_output_dir

TASK_BITS = 33  #: a row's number inside its task takes the lower bits of its place
LOCAL = (1 << TASK_BITS) - 1


def power(base: int, exponent: np.ndarray) -> np.ndarray:
    """``base ** exponent`` modulo 2**64, value by value."""
    out = np.ones(len(exponent), np.uint64)
    left = exponent.astype(np.uint64)
    while base != 1 and left.any():
        out = np.where(left & np.uint64(1), out * np.uint64(base), out)
        left >>= np.uint64(1)
        base = base * base % 2**64
    return out


def _within_tasks(group: int, totals: dict[int, int], names: list[str]):
    def run(batches):
        place = TaskContext.get().partitionId() << TASK_BITS
        last, count, carried = None, 0, dict.fromkeys(totals, np.uint64(0))
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            code = pc.dictionary_encode(batch.column(group), null_encoding="encode")
            index = code.indices.to_numpy()
            new = np.concatenate([[True], index[1:] != index[:-1]])
            new[0] = last is None or code.dictionary[index[0]].as_py() != last[0]
            at = np.arange(n)
            start = np.maximum.accumulate(np.where(new, at, 0))
            older = np.cumsum(new) == 0  # rows of the group that the batch before ended with
            position = np.where(older, at + count, at - start)
            columns = [*batch.columns, pa.array(place + at), pa.array(position)]
            for column, base in totals.items():
                x = batch.column(column).to_numpy().view(np.uint64) * power(base, position)
                total = np.cumsum(x)
                total = total - np.where(older, np.uint64(0), total[start] - x[start]) + np.where(older, carried[column], np.uint64(0))
                carried[column] = total[-1]
                columns.append(pa.array(total.view(np.int64)))
            last, count, place = (code.dictionary[index[-1]].as_py(),), int(position[-1]) + 1, place + n
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _across_tasks(width: int, bases: list[int], before: dict[int, tuple], names: list[str]):
    def run(batches):
        for batch in batches:
            place = batch.column(width).to_numpy()
            position = batch.column(width + 1).to_numpy().copy()
            totals = [batch.column(width + 2 + i).to_numpy().view(np.uint64).copy() for i in range(len(bases))]
            first = position == place & LOCAL  # rows of the group that the task began with
            task = place >> TASK_BITS
            for t in np.unique(task[first]):
                if t in before:
                    rows = first & (task == t)
                    count, *had = before[t]
                    position[rows] += count
                    for total, base, value in zip(totals, bases, had, strict=True):
                        total[rows] = total[rows] * power(base, np.array([count]))[0] + np.uint64(value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(position), *(pa.array(x.view(np.int64)) for x in totals)], names)

    return run


def running(rows: DataFrame, group: str, order: list[str], totals: dict[str, int] | None = None, position: str = "position") -> DataFrame:
    """``rows`` with their number (from 0) inside ``group`` in the order of ``order``, nulls first.

    ``totals`` asks for running totals of columns of type long without nulls: with
    ``{"x": b}``, column ``x_total`` is the sum of ``x * b ** position`` up to and
    with the row, modulo 2**64. That is a plain sum for b = 1, and for a large odd
    b a digest of all values so far and their order. Rows that tie on all of
    ``order`` are numbered in any order. The rows are written to the shared folder
    twice: once as given, so that they aren't computed again for choosing the
    ranges, and once in order.
    """
    spark, totals = rows.sparkSession, totals or {}
    given = new_output_dir(spark, "unordered")
    rows.write.parquet(given)
    rows = spark.read.parquet(given)
    place, position, *sums = unused(rows, "place", position, *(f"{c}_total" for c in totals))
    added = {place: F.lit(0).cast("long"), position: F.lit(0).cast("long"), **{c: F.lit(0).cast("long") for c in sums}}
    schema = rows.withColumns(added).schema
    at = {rows.columns.index(c): base for c, base in totals.items()}
    path = new_output_dir(spark, "ordered")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    ranged.mapInArrow(_within_tasks(rows.columns.index(group), at, schema.names), schema).write.parquet(path)
    ordered = spark.read.parquet(path)

    state = F.struct(F.col(group).alias("group"), F.col(position).alias("position"), F.array(*sums).cast("array<long>").alias("totals"))
    ends = ordered.groupBy(F.shiftright(place, TASK_BITS).alias("task")).agg(F.min_by(state, place).alias("first"), F.max_by(state, place).alias("last"), F.max(place).alias("end"))
    before, last, had = {}, None, None
    for task in sorted(ends.collect(), key=lambda r: r.task):  # one row per task
        if last is not None and last[0] == task.first.group:
            before[task.task] = had
        last, had = (task.last.group,), (task.last.position + 1, *(x % 2**64 for x in task.last.totals))
        if task.last.position == task.end & LOCAL and task.task in before:  # the whole task is one group
            count, *earlier = before[task.task]
            had = (count + had[0], *((x * pow(b, count, 2**64) + y) % 2**64 for x, y, b in zip(had[1:], earlier, totals.values(), strict=True)))
    out = rows.withColumns({position: F.lit(0).cast("long"), **{c: F.lit(0).cast("long") for c in sums}}).schema
    return ordered.mapInArrow(_across_tasks(len(rows.columns), list(totals.values()), before, out.names), out)
