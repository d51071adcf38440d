"""Per-group ranks and aggregates, with separate strategies for small and large groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from parcelval.operators.joins import lookup_join
from parcelval.operators.timeline import Timeline
from parcelval.sources.workspace import materialize


@dataclass(frozen=True)
class SmallGroups:
    """Window-based strategy for groups that fit in one task. All operations share one shuffle."""

    key: str

    def with_rank(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Set ``rank`` to the zero-based row number within each group, sorted by ``order_by``."""
        window = Window.partitionBy(self.key).orderBy(*order_by)
        return rows.withColumn("rank", row_number().over(window) - 1)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the given group-level aggregates to every row."""
        window = Window.partitionBy(self.key)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )


@dataclass(frozen=True)
class LargeGroups:
    """Strategy for groups of any size. Large groups stay distributed, at the cost of extra passes."""

    key: str

    def with_rank(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Set ``rank`` to the zero-based row number within each group, sorted by ``order_by``."""
        ranked = Timeline.of(materialize(rows), [self.key], order_by).with_rank("rank")
        return materialize(ranked.rows.drop("slice"))

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the given group-level aggregates to every row."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return lookup_join(
            rows, materialize(rows.groupBy(self.key).agg(*agg_exprs)), self.key
        )


Groups = SmallGroups | LargeGroups
