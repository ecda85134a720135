"""Order-dependent operations that avoid processing a whole table or group in a single task.

A window function sorts each window partition in one task. Here the rows are first range-partitioned
into slices of similar size, so a skewed group spans many slices. Windows then run per slice, and
values needed from other slices come from a summary table with at most two rows per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelstats.functions.columns import array_literal
from reelstats.operators.joins import join_lookup
from reelstats.workspace import checkpoint_rows

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def get_top_n(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by))
    ).orderBy(rank_col)


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return each group's top ``limit`` rows according to ``order_by``, ranked from 1.

    Spark applies the limit in every task before the shuffle, which shrinks skewed groups early.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Sort all rows and number them from 1. The output partitions preserve the sort order."""
    # The input partition id acts as a salt for large runs of ties and is stable across task retries.
    ordered = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    position_cols = {
        _SLICE: spark_partition_id(),
        output_col: monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK),
    }
    sliced = checkpoint_rows(ordered.drop("_origin").withColumns(position_cols))
    is_single_partition = sliced.rdd.getNumPartitions() <= 1
    slice_sizes = (
        {} if is_single_partition else dict(sliced.groupBy(_SLICE).count().collect())
    )
    preceding_sizes = (
        slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))
    )
    offsets = array_literal(list(accumulate(preceding_sizes, initial=1)), "bigint")
    return sliced.withColumn(output_col, get(offsets, _SLICE) + col(output_col)).drop(
        _SLICE
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows in ascending order of a column whose values are unique within a group."""

    sliced: DataFrame
    group: tuple[str, ...]
    order: str
    slice_count: int

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> "OrderedGroups":
        """Range-partition ``df``. The boundaries are sampled, so a checkpoint keeps them stable."""
        partitioned = df.repartitionByRange(*group_cols, order_col)
        sliced = checkpoint_rows(partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(sliced, tuple(group_cols), order_col, sliced.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter by ``condition``; subsequent operations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_totals(self, *weight_cols: str) -> "OrderedGroups":
        """Add ``<weight>_before`` (exclusive running sum) and ``<weight>_total`` (group sum)."""
        preceding_frame = (Window.unboundedPreceding, -1)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        zero = lit(0)
        summaries, carried, added = {}, {}, {}
        for weight in weight_cols:
            total = F.sum(weight)
            summaries[weight] = total
            carried[f"_{weight}_before"] = total.over(
                self._across_slices().rowsBetween(*preceding_frame)
            )
            carried[f"_{weight}_total"] = total.over(
                self._across_slices().rowsBetween(*full_frame)
            )
            local_prefix_sum = coalesce(
                total.over(self._within_slice().rowsBetween(*preceding_frame)), zero
            )
            added[f"{weight}_before"] = (
                coalesce(f"_{weight}_before", zero) + local_prefix_sum
            )
            added[f"{weight}_total"] = coalesce(
                f"_{weight}_total",
                total.over(self._within_slice().rowsBetween(*full_frame)),
            )
        return self._extend(summaries, carried, added)

    def with_previous(self, value_col: str, output_col: str) -> "OrderedGroups":
        """Add the lag of ``value_col``, which must be non-null. A group's first row gets null."""
        return self._with_neighbour(
            value_col, output_col, max_by(value_col, self.order), rows_back=1
        )

    def with_next(self, value_col: str, output_col: str) -> "OrderedGroups":
        """Add the lead of ``value_col``, which must be non-null. A group's last row gets null."""
        return self._with_neighbour(
            value_col, output_col, min_by(value_col, self.order), rows_back=-1
        )

    def _with_neighbour(
        self, value_col: str, output_col: str, boundary_value: Column, rows_back: int
    ) -> "OrderedGroups":
        local_neighbour = lag(value_col, rows_back).over(self._within_slice())
        return self._extend(
            summaries={"_border": boundary_value},
            carried={
                "_neighbour": lag("_border", rows_back).over(self._across_slices())
            },
            added={output_col: coalesce(local_neighbour, "_neighbour")},
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.group).orderBy(self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE)

    def _extend(
        self,
        summaries: dict[str, Column],
        carried: dict[str, Column],
        added: dict[str, Column],
    ) -> "OrderedGroups":
        """Compute the ``added`` columns from the rows and the cross-slice ``carried`` columns.

        ``summaries`` are aggregates per slice and group. ``carried`` are window expressions over
        those aggregates, and are null for groups contained in a single slice.
        """
        if self.slice_count <= 1:
            df = self.sliced.withColumns(dict.fromkeys(carried, lit(None)))
        else:
            keys = [_SLICE, *self.group]
            slices_per_group = count("*").over(Window.partitionBy(*self.group))
            split_groups = (
                self.sliced.groupBy(*keys)
                .agg(*(summary.alias(name) for name, summary in summaries.items()))
                .withColumns({**carried, "_parts": slices_per_group})
                .where(col("_parts") > 1)
                .select(*keys, *carried)
            )
            # Only a slice's first and last groups can be split, so this broadcasts <= 2 rows per slice.
            df = join_lookup(self.sliced, broadcast(split_groups), keys, "left")
            df = df.repartitionById(self.slice_count, _SLICE)
        return replace(self, sliced=df.withColumns(added).drop(*carried))
