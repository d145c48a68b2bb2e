"""Minimax contiguous sharding: minimize the largest shard while preserving group order.

Documents with identical text form a group that is never split. Spark assigns the groups
consecutive byte ranges, ordered by their first documents. A binary search with a greedy
feasibility check then finds the smallest shard capacity that fits all groups.

The search avoids collecting all groups to the driver. It runs on a coarse layout that treats a
multi-group range as splittable at any offset, so the resulting capacity is a lower bound. Spark
refines the ranges that contain a shard boundary, and the search repeats until every boundary falls
between two groups. At that point the lower bound is achieved, so the result is optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.arrays import array_literal
from loadloom.llm.documents import (
    Columns,
    pack_passthrough,
    document_key,
    text_bytes,
    unpack_passthrough,
)
from loadloom.llm.shuffles import materialize_and_free_shuffles, with_group_minimum
from loadloom.operators.ordering import with_running_sums

RECORD_OVERHEAD_BYTES = 16
DETAIL_BITS = 10


class Cell(NamedTuple):
    """A bucket of groups whose start offsets satisfy ``start >> shift == number``."""

    shift: int
    number: int


class ByteRange(NamedTuple):
    """A byte range covering either a single group or several groups from the same ``cell``."""

    start: int
    end: int
    cell: Cell | None = None


class RangeLayout:
    """Contiguous byte ranges that cover the whole corpus."""

    def __init__(self, ranges: Iterable[ByteRange]) -> None:
        self.stretches = sorted(set(ranges))
        self.total = self.stretches[-1].end
        self._starts = [byte_range.start for byte_range in self.stretches]

    def smallest_capacity(self, n_shards: int) -> int:
        """Return the smallest capacity at which greedily filled shards cover all ranges."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(n_shards):
                offset, _ = self._cuts_around(offset + capacity)
            return offset == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def cuts(self, n_shards: int, capacity: int) -> list[int]:
        """Return the start offset of every shard except the first.

        Filling each shard to capacity would leave the last ones empty whenever a single group
        determines the capacity. Where possible, a shard instead takes an even share of the
        remaining bytes, adjusted so that it and all later shards reach the max-min shard size.
        """
        min_size = self._greatest_minimum(n_shards)
        lower_bounds = [self.total]
        upper_bounds = [self.total]
        for _ in range(n_shards - 1):
            lower_bounds.append(self._cuts_around(lower_bounds[-1] - capacity)[1])
            upper_bounds.append(self._cuts_around(upper_bounds[-1] - min_size)[0])
        boundaries = [0]
        for n_remaining in range(n_shards - 1, 0, -1):
            start = boundaries[-1]
            even_split = start + (self.total - start) // (n_remaining + 1)
            nearest = min(
                self._cuts_around(even_split),
                key=lambda offset: abs(offset - even_split),
            )
            balanced = max(
                min(nearest, upper_bounds[n_remaining]),
                self._cuts_around(start + min_size)[1],
            )
            max_end, _ = self._cuts_around(start + capacity)
            boundaries.append(min(max(balanced, lower_bounds[n_remaining]), max_end))
        return boundaries[1:]

    def cells_cut_by(self, boundaries: Iterable[int]) -> set[Cell]:
        """Return the cells in which a shard boundary might split a group."""
        matches = ((offset, self._stretch_at(offset)) for offset in boundaries)
        return {
            cell
            for offset, (start, end, cell) in matches
            if cell and start < offset < end
        }

    def _greatest_minimum(self, n_shards: int) -> int:
        """Return the largest achievable minimum shard size, or 1 if there are too few groups."""

        def is_infeasible(min_size: int) -> bool:
            offset = 0
            for _ in range(n_shards - 1):
                _, offset = self._cuts_around(offset + min_size)
            return offset + min_size > self.total

        return max(bisect_left(range(self.total + 1), True, key=is_infeasible) - 1, 1)

    def _cuts_around(self, offset: int) -> tuple[int, int]:
        offset = min(max(offset, 0), self.total)
        start, end, cell = self._stretch_at(offset)
        return (offset, offset) if cell or offset in (start, end) else (start, end)

    def _stretch_at(self, offset: int) -> ByteRange:
        return self.stretches[bisect_right(self._starts, offset) - 1]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keep_cols: Columns = ("*",),
    detail_bits: int = DETAIL_BITS,
) -> DataFrame:
    """Return each row's ``keep_cols`` with its ``size``, ``shard`` and consecutive ``slot`` index.

    ``size`` is the text's UTF-8 byte length plus ``RECORD_OVERHEAD_BYTES``. Null text is treated as
    empty, null ids sort last, and duplicate rows get separate slots. A group larger than an even
    share determines the capacity, and some shards stay empty if there are too few groups. Empty
    input gives empty output.

    Each refinement collects at most ``n_shards * 2**detail_bits`` summary rows to the driver.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_docs = docs.select(
        pack_passthrough(keep_cols),
        document_key().alias("key"),
        F.unhex(F.sha2(text_bytes(), 256)).alias("group"),
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
    )
    doc_offsets = _with_byte_offsets(
        materialize_and_free_shuffles(sized_docs, "sized-documents")
    )
    boundaries = _find_shard_boundaries(
        _compute_group_extents(doc_offsets), n_shards, detail_bits
    )
    sharded = _with_shard(doc_offsets, boundaries)
    first_rows = sharded.groupBy("shard").agg(F.min("row").alias("first_row"))
    joined = sharded.join(F.broadcast(first_rows), "shard")
    return unpack_passthrough(
        joined.withColumn("slot", F.expr("row - first_row")), "size", "shard", "slot"
    )


def write_shards(docs: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write the documents as Parquet to ``{output_dir}/shard={n}``, with files in slot order."""
    sorted_df = assign_shards(docs, n_shards).orderBy("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_byte_offsets(sized_docs: DataFrame) -> DataFrame:
    """Add each document's ``row`` number and ``start`` offset, keeping duplicates adjacent."""
    grouped = materialize_and_free_shuffles(
        with_group_minimum(sized_docs, "group", "key", "leader"), "grouped-documents"
    )
    sum_exprs = {"rows": F.lit(1), "bytes": F.col("size")}
    running_totals = with_running_sums(grouped, [], ["leader", "key"], sum_exprs)
    doc_offsets = running_totals.selectExpr(
        "carried",
        "leader",
        "size",
        "running_rows AS row",
        "running_bytes - size AS start",
    )
    return materialize_and_free_shuffles(doc_offsets, "line")


def _compute_group_extents(doc_offsets: DataFrame) -> DataFrame:
    extents = [
        F.min("start").alias("start"),
        F.max(F.expr("start + size")).alias("end"),
    ]
    return materialize_and_free_shuffles(
        doc_offsets.groupBy("leader").agg(*extents).drop("leader"), "groups"
    )


def _find_shard_boundaries(
    groups: DataFrame, n_shards: int, detail_bits: int
) -> list[int]:
    total_bytes = groups.agg(F.max("end")).first()[0]
    if total_bytes is None:
        return []
    layout = RangeLayout([ByteRange(0, total_bytes, Cell(total_bytes.bit_length(), 0))])
    while True:
        boundaries = layout.cuts(n_shards, layout.smallest_capacity(n_shards))
        cells_to_refine = layout.cells_cut_by(boundaries)
        if not cells_to_refine:
            return boundaries
        unchanged = [
            byte_range
            for byte_range in layout.stretches
            if byte_range.cell not in cells_to_refine
        ]
        layout = RangeLayout(
            [*unchanged, *_refine_cells(groups, cells_to_refine, detail_bits)]
        )


def _refine_cells(
    groups: DataFrame, cells: Collection[Cell], detail_bits: int
) -> set[ByteRange]:
    """Split cells into finer ones. The last group in each may be huge, so it gets its own range."""
    ranges = set()
    for shift in {cell.shift for cell in cells}:
        cell_numbers = [cell.number for cell in cells if cell.shift == shift]
        finer_shift = max(shift - detail_bits, 0)
        summaries = (
            groups.where(F.shiftright("start", shift).isin(cell_numbers))
            .groupBy(F.shiftright("start", finer_shift))
            .agg(F.min("start"), F.max("start"), F.max("end"), F.count("*"))
        )
        for cell_number, first_start, last_start, end, n_groups in summaries.collect():
            ranges.add(ByteRange(last_start, end))
            if n_groups > 1:
                ranges.add(
                    ByteRange(
                        first_start,
                        last_start,
                        Cell(finer_shift, cell_number) if n_groups > 2 else None,
                    )
                )
    return ranges


def _with_shard(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add ``shard``, the count of boundaries <= ``start``, using a binary search in generated code."""
    df = df.withColumn("shard", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = F.col("shard") + (1 << bit)
        reaches_boundary = F.get(
            array_literal(boundaries, "bigint"), candidate - 1
        ) <= F.col("start")
        df = df.withColumn(
            "shard", F.when(reaches_boundary, candidate).otherwise(F.col("shard"))
        )
    return df
