"""Window functions and row numbers that never put a whole key, or the whole table, into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.conditions import zero_if_null
from starloom.functions.times import epoch_minutes
from starloom.sources.scratch import materialize_with_metrics

# One task sorts this many rows of a key in a fraction of a second, which is less than splitting them would cost.
MAX_UNSPLIT_ROWS = 50_000

# For each aggregate: the function itself, and how two of its partial results combine.
_AGGREGATES: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, lambda one, other: zero_if_null(one) + zero_if_null(other)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}

# monotonically_increasing_id() keeps the row's place within its partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SplitWindow:
    """``Window.partitionBy(keys).orderBy(order)``, evaluated one block of a key at a time.

    ``block`` cuts each key's ordered rows into consecutive stretches, such as the minutes of a timeline. Blocks
    are sorted in separate tasks. Only their first rows then meet, to pass on what the earlier blocks held.
    Without a ``block`` this is an ordinary window.
    """

    keys: Sequence[str]
    block: Column | None
    order: Sequence[str]
    descending: bool = False
    nulls_first: bool = False

    @classmethod
    def by_time(
        cls, key: str, time: str, *ties: str, nulls_first: bool = False
    ) -> SplitWindow:
        """Each key's rows in time order, in blocks of one minute."""
        return cls([key], epoch_minutes(time), [time, *ties], nulls_first=nulls_first)

    def sized_for(self, most_rows_per_key: int) -> SplitWindow:
        """Do without blocks if no key is large. Consecutive steps then share one shuffle and one sort."""
        return (
            self if most_rows_per_key > MAX_UNSPLIT_ROWS else replace(self, block=None)
        )

    def reversed(self) -> SplitWindow:
        """The same rows from last to first, which turns "previous" into "next"."""
        return replace(
            self, descending=not self.descending, nulls_first=not self.nulls_first
        )

    def previous(
        self, rows: DataFrame, value: Column, name: str, keep: Column | None = None
    ) -> DataFrame:
        """Add the previous row's ``value`` as column ``name``, like ``lag``.

        ``keep`` filters the result. Most rows can be settled within their block and are not shuffled again.
        """
        keep = F.lit(True) if keep is None else keep
        within = self._within_block()
        if self.block is None:
            return rows.withColumn(name, F.lag(value).over(within)).filter(keep)
        opens = F.row_number().over(within) == 1
        last = F.when(opens, F.last(value).over(_unbounded_frame(within)))
        rows = rows.withColumn("_block", self.block)
        rows = rows.withColumns(
            {name: F.lag(value).over(within), "_opens": opens, "_last": last}
        )
        handed_on = F.when(
            F.col("_opens"), F.lag("_last").over(self._across_blocks())
        ).otherwise(F.col(name))
        rows = rows.filter(F.col("_opens") | keep).withColumn(name, handed_on)
        return rows.filter(keep).drop("_block", "_opens", "_last")

    def preceding(self, rows: DataFrame, **aggregates: tuple[str, Column]) -> DataFrame:
        """Add the ``"sum"``, ``"min"`` or ``"max"`` of a value over all earlier rows; an empty sum is 0."""
        if self.block is not None:
            return self._preceding_by_block(rows, aggregates)
        for name, (kind, value) in aggregates.items():
            aggregate, combine = _AGGREGATES[kind]
            rows = rows.withColumn(
                name,
                combine(
                    aggregate(value).over(_preceding_frame(self._within_block())),
                    F.lit(None),
                ),
            )
        return rows

    def _preceding_by_block(
        self, rows: DataFrame, aggregates: dict[str, tuple[str, Column]]
    ) -> DataFrame:
        within = self._within_block()
        across = _preceding_frame(self._across_blocks())
        block = Window.partitionBy(*self.keys, "_block")
        local = {"_opens": F.row_number().over(within) == 1}
        carried = {}
        combined = {}
        for name, (kind, value) in aggregates.items():
            aggregate, combine = _AGGREGATES[kind]
            carry = f"_carry_{name}"
            local[name] = aggregate(value).over(_preceding_frame(within))
            local[carry] = aggregate(value).over(_unbounded_frame(within))
            carried[carry] = F.when(F.col("_opens"), aggregate(carry).over(across))
            combined[name] = combine(F.col(name), aggregate(carry).over(block))
        rows = (
            rows.withColumn("_block", self.block)
            .withColumns(local)
            .withColumns(carried)
            .withColumns(combined)
        )
        return rows.drop("_block", "_opens", *carried)

    def _sorted(self, name: str) -> Column:
        if self.descending:
            return (
                F.desc_nulls_first(name)
                if self.nulls_first
                else F.desc_nulls_last(name)
            )
        return F.asc_nulls_first(name) if self.nulls_first else F.asc_nulls_last(name)

    def _within_block(self) -> WindowSpec:
        partition = self.keys if self.block is None else [*self.keys, "_block"]
        return Window.partitionBy(*partition).orderBy(*map(self._sorted, self.order))

    def _across_blocks(self) -> WindowSpec:
        """Gathers the rows that open a key's blocks. All other rows stay spread out by block."""
        others_by_block = F.when(~F.col("_opens"), F.col("_block"))
        return Window.partitionBy(*self.keys, "_opens", others_by_block).orderBy(
            self._sorted("_block")
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number all rows from ``after + 1`` without gaps, ascending by ``order`` with nulls last.

    The rows are range-sorted and numbered within each partition, then shifted by the sizes of the partitions
    before it. They are stored in between, so a lost executor cannot change a number.
    """
    placed = rows.orderBy(*map(F.asc_nulls_last, order)).withColumn(
        name, F.monotonically_increasing_id()
    )
    partition = F.shiftright(name, _ROW_BITS).cast("int")
    placed, measured = materialize_with_metrics(
        placed, last=zero_if_null(F.max(partition))
    )
    sizes = (
        dict(placed.groupBy(partition).count().collect()) if measured["last"] else {}
    )
    firsts = accumulate(
        (sizes.get(index, 0) for index in range(measured["last"])), initial=after + 1
    )
    place = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn(name, F.get(F.lit(list(firsts)), partition) + place)
