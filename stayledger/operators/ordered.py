"""Window functions over groups that may be too large for one task.

A window sorts each group in a single task. Top-N queries drop the other rows before the shuffle. Otherwise
a large group is split into consecutive *range buckets* (for example, the hours of a booking's history). The
window runs within each bucket, and a second window over one summary row per bucket supplies the carry-in
from preceding buckets. Both approaches give exact results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.skew import HotKeys

_RANGE_BUCKET = "_stretch"
_CARRY_IN = "_carried"

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int = 1,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``rank_col``.

    Spark plans this with a partial ``WindowGroupLimit``: every task keeps just ``n`` candidates per group
    before the shuffle, so a block booking with a third of all events costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ascending ``order`` within each group.

    Build one with :meth:`splitting_hot` or :meth:`splitting_all`. Their ``range_bucket`` must be a non-null integer
    that is non-decreasing along ``order``. Wrap nullable keys in a struct.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: SortOrder
    is_split: Column | None

    @classmethod
    def splitting_hot(
        cls,
        df: DataFrame,
        hot_keys: HotKeys,
        order: SortOrder,
        range_bucket: Column,
        *,
        distinct: bool = False
    ) -> Self:
        """Group by ``hot_keys.keys`` and bucket only the hot groups. With no hot keys, all windows share one shuffle.

        ``distinct`` deduplicates the rows first, reusing that shuffle when no key is hot.
        """
        if not hot_keys:
            return cls(
                df.repartition(*hot_keys.keys).distinct() if distinct else df,
                hot_keys.keys,
                order,
                None,
            )
        df = df.distinct() if distinct else df
        return cls(
            df.withColumn(
                _RANGE_BUCKET, F.when(hot_keys.is_hot(), range_bucket).otherwise(0)
            ),
            hot_keys.keys,
            order,
            hot_keys.is_hot(),
        )

    @classmethod
    def splitting_all(
        cls, df: DataFrame, keys: Sequence[str], order: SortOrder, range_bucket: Column
    ) -> Self:
        """Bucket every group, for inputs with few groups. Without ``keys`` the whole input is one group."""
        return cls(df.withColumn(_RANGE_BUCKET, range_bucket), keys, order, F.lit(True))

    def previous(self, **values: Column) -> Self:
        """Add a column per keyword argument with its last non-null value among the group's preceding rows."""
        return self._extended(
            values,
            last_row=-1,
            accumulate=lambda value: F.last(value, ignorenulls=True),
            summarise=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
        )

    def running_totals(self, **values: Column) -> Self:
        """Add each keyword argument's per-group running total, including the current row. Values must be non-null."""
        return self._extended(
            values,
            last_row=Window.currentRow,
            accumulate=F.sum,
            summarise=F.sum,
            combine=lambda bucket_sum, carry_in: bucket_sum
            + F.coalesce(carry_in, F.lit(0)),
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.rows.drop(_RANGE_BUCKET)

    def _extended(
        self,
        values: dict[str, Column],
        last_row: int,
        accumulate: Callable[[Column], Column],
        summarise: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Compute a running aggregate within each bucket and combine it with the carry-in from preceding buckets."""
        bucket_keys = (
            [*self.keys] if self.is_split is None else [*self.keys, _RANGE_BUCKET]
        )
        window = (
            Window.partitionBy(bucket_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        df = self.rows.withColumns(
            {name: accumulate(value).over(window) for name, value in values.items()}
        )
        if self.is_split is None:
            return replace(self, rows=df)
        buckets = self.rows.filter(self.is_split).groupBy(bucket_keys)
        summaries = buckets.agg(
            *(summarise(value).alias(name) for name, value in values.items())
        )
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(_RANGE_BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_in = F.struct(
            *(accumulate(F.col(name)).over(preceding).alias(name) for name in values)
        ).alias(_CARRY_IN)
        joined_df = df.join(
            summaries.select(*bucket_keys, carry_in), bucket_keys, "left"
        )
        combined_df = joined_df.withColumns(
            {name: combine(F.col(name), F.col(_CARRY_IN)[name]) for name in values}
        )
        return replace(self, rows=combined_df.drop(_CARRY_IN))


def log_scale_bucket(value: Column) -> Column:
    """Return a range bucket for a numeric sort key. Buckets are about 1% wide, so a few thousand cover any total."""
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 100)
