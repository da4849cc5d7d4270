"""Global and per-group row numbering in a given order, without a single-task window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  Instead the rows are range-partitioned on the order (plus a tie
breaker, so that even one key holding a third of the data is split across
tasks), sorted inside each partition and checkpointed once so that the
partition layout is frozen.  Each partition then only needs the number of
rows in the partitions before it: a table with one row per partition, which
is bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

_TIE = "__tie"
_PID = "__pid"
_MID = "__mid"

#: Binary digits of the number of lines of one file that are numbered together.
BLOCK_BITS = 16

#: The same of the number of such blocks whose sizes are added up together.
CHUNK_BITS = 12

#: Rows that one task sorts, on average, where tables are numbered.
TASK_ROWS = 1 << 19

#: Rows of a group that are numbered together; larger groups are cut into blocks of lines.
GROUP_ROWS = 1 << 17


def task_count(df: DataFrame) -> int:
    """How many tasks share the rows of ``df``, so that the memory of one doesn't grow with the table.

    Counts the rows, which is cheap for stored tables.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def range_layout(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, materialised in the checkpoint folder.

    Adds ``__pid`` (the frozen partition) and ``__mid`` (consecutive inside a
    partition, following the sort).  Exact copies are split across partitions
    by a tie breaker, so no key forces all its rows into one task.  Without an
    explicit ``partitions`` the shuffle starts from spark.sql.shuffle.partitions
    and adaptive execution merges neighbouring ranges to the advisory size,
    which keeps the ranges in order.
    """
    checkpoint_root(df.sparkSession)
    cols = _order_columns(order) + [F.col(_TIE)]
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranged = keyed.repartitionByRange(partitions, *cols) if partitions else keyed.repartitionByRange(*cols)
    laid = ranged.sortWithinPartitions(*cols).checkpoint(eager=True)
    return laid.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())


def with_row_ordinal(df: DataFrame, order: Sequence[str | Column], name: str = "row_id",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the gap-free 1-based position of each row in ``order``.

    Rows that tie on ``order`` get consecutive numbers in an arbitrary order.
    """
    laid = range_layout(df, order, partitions)
    sizes = laid.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    out = laid.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col("__off") + F.col(_MID) - F.col("__first") + 1).drop(
        _PID, _MID, _TIE, "__off", "__first"
    )


def with_group_ordinal(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                       name: str = "seq", partitions: int | None = None,
                       size_name: str | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... within each group, following ``order``.

    Rows whose group key has a null get a null number.  A group spread over
    several range partitions is numbered piecewise: each (group, partition)
    cell is numbered locally and shifted by the group's rows in earlier
    partitions, so a hot group is processed by many tasks.  ``size_name``
    also attaches the number of rows of the group.
    """
    group = list(group)
    laid = range_layout(df, [*group, *order], partitions)
    cell = [*group, _PID]
    local = laid.withColumn(
        "__go_local", F.row_number().over(Window.partitionBy(*cell).orderBy(*_order_columns(order), F.col(_TIE)))
    )
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        laid.groupBy(*cell).agg(F.count(F.lit(1)).alias("__go_n"))
        .select(*[F.col(c).alias(f"__go_c_{c}") for c in cell],
                F.coalesce(F.sum("__go_n").over(earlier), F.lit(0)).alias("__go_prior"),
                F.sum("__go_n").over(Window.partitionBy(*group)).alias("__go_size"))
    )
    cond = [local[c].eqNullSafe(cells[f"__go_c_{c}"]) for c in cell]
    out = local.join(cells, cond, "left")
    has_group = F.lit(True)
    for g in group:
        has_group = has_group & F.col(g).isNotNull()
    out = out.withColumn(name, F.when(has_group, F.col("__go_prior") + F.col("__go_local")).cast("bigint"))
    if size_name:
        out = out.withColumn(size_name, F.col("__go_size"))
    return out.drop(_PID, _MID, _TIE, "__go_local", "__go_prior", "__go_size", *[f"__go_c_{c}" for c in cell])


def _with_rows_before(sizes: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the rows (``__n``) of all earlier blocks of the group, in delivery order.

    Two levels of running sums: inside a chunk of blocks of one file, and over the
    totals of the chunks, so that no task sees the sizes of all blocks.
    """
    chunk = [*group, "__file", "__chunk"]
    sizes = sizes.withColumn("__chunk", F.shiftright("__block", CHUNK_BITS))
    inside = Window.partitionBy(*chunk).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(*group).orderBy("__file", "__chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy(*chunk).agg(F.sum("__n").alias("__rows")).withColumn("__earlier", F.sum("__rows").over(chunks)).drop("__rows")
    before = F.coalesce(F.sum("__n").over(inside), F.lit(0))
    return sizes.withColumn(name, before).join(totals, chunk).withColumn(
        name, F.col(name) + F.coalesce("__earlier", F.lit(0))).drop("__chunk", "__earlier")


def with_line_ordinal(df: DataFrame, name: str | None, group: str | None = None, seq: str = "seq",
                      within: tuple[int, int] | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in delivery order (``file_name``, ``line_no``), and ``seq``: the same within each value of ``group``.

    Rows are dealt by file and a fixed range of lines.  Each such block is
    numbered by itself and shifted by the rows of the blocks before it, so a large
    file is spread over many tasks.  A group is numbered in one piece, unless it has
    over ``GROUP_ROWS`` rows: then it is cut into the same blocks.  Copies of a
    line are numbered alike in both.  A null group gets null numbers.  Leave out
    ``name`` to number groups only.  ``within`` keeps only positions in that range,
    and drops the other blocks before the shuffle.
    """
    block = {"__file": F.coalesce("file_name", F.lit("")),
             "__block": F.coalesce(F.shiftright("line_no", BLOCK_BITS), F.lit(-(2**62)))}
    count = F.count(F.lit(1)).alias("__n")
    placed = df.withColumns(block)
    tasks, out = task_count(df), placed
    if name:
        blocks = _with_rows_before(placed.groupBy(*block).agg(count), [], "__before")
        if within:
            blocks = blocks.where((F.col("__before") < within[1]) & (F.col("__before") + F.col("__n") >= within[0]))
        out = out.join(F.broadcast(blocks.drop("__n")), list(block))
        out = out if within else out.repartition(tasks, *block)
        out = out.withColumn(name, F.row_number().over(Window.partitionBy(*block).orderBy("file_name", "line_no")) + F.col("__before"))
    if group:
        keys = [group, *block]
        large = df.groupBy(group).agg(count).where(F.col(group).isNotNull() & (F.col("__n") > GROUP_ROWS))
        large = F.broadcast(large.select(group, F.lit(True).alias("__large")))
        sizes = _with_rows_before(placed.join(large, group).groupBy(*keys).agg(count), [group], "__earlier_rows")
        # Rows without a group aren't numbered, so they can stay apart too.
        apart = F.col("__large").isNotNull() | F.col(group).isNull()
        out = out.join(large, group, "left").withColumns({
            "__file": F.when(apart, F.col("__file")).otherwise(""), "__block": F.when(apart, F.col("__block")).otherwise(0)})
        out = out.repartition(tasks, *keys).join(sizes.drop("__n"), keys, "left")
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*([name] if name else ["file_name", "line_no"])))
        out = out.withColumn(seq, F.when(F.col(group).isNotNull(), place + F.coalesce("__earlier_rows", F.lit(0))))
        out = out.select(*df.columns, *([name] if name else []), seq)
    out = out.drop(*block, "__before")
    return out.where(F.col(name).between(*within)) if within else out


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row (broadcast, bounded to one row)."""
    return df.join(F.broadcast(one_row.limit(1)), how="left_outer", on=F.lit(True))


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position (a bounded top-n)."""
    cols = _order_columns(order)
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))
