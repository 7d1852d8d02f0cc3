"""Streaming state, persisted between micro-batches in tables that support pruned reads."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.session import concurrently
from feedgauge.sources.warehouse import TableSpec, Warehouse

USER_BUCKETS = 4096

FilterValues = Collection[int | date]


def user_bucket(user_col: str = "user_id") -> Column:
    """Return the hash `bucket` that sorts per-user state, so a batch can skip other buckets."""
    return F.expr(
        f"if({user_col} IS NULL, NULL, pmod(hash({user_col}), {USER_BUCKETS}))"
    ).alias("bucket")


@dataclass(frozen=True)
class BatchState:
    """A stream's state as of a given micro-batch.

    A batch reads only what previous batches wrote, which makes it idempotent: when replayed after
    a failure, it computes the same deltas and writes them to the same locations.
    """

    warehouse: Warehouse
    stream: str
    number: int

    def earlier(self, spec: TableSpec, **filters: FilterValues) -> DataFrame:
        """Read the rows written by previous batches, filtering each column to the given values."""
        df = self._tables.delta_log(spec).read(self.number)
        for column, values in filters.items():
            literals = (
                f"DATE'{value}'" if isinstance(value, date) else str(value)
                for value in values
            )
            df = df.filter(
                f"{column} IN ({', '.join(literals)})" if values else "false"
            )
        return df

    def so_far(
        self, spec: TableSpec, delta_df: DataFrame, **filters: FilterValues
    ) -> DataFrame:
        """Return the rows from `earlier` merged with this batch's delta."""
        previous_df = self.earlier(spec, **filters)
        return spec.merge(
            previous_df.unionByName(delta_df.select(*previous_df.columns))
        )

    def commit(
        self, *deltas: tuple[TableSpec, DataFrame], result: TableSpec, rows: DataFrame
    ) -> None:
        """Write deltas to the state tables and overwrite the affected (small) result partitions."""
        table = self.warehouse.table(result)
        concurrently(
            self.warehouse.spark,
            partial(table.replace_partitions, table.one_file_each(rows)),
            *(
                partial(self._tables.delta_log(spec).write, self.number, delta_df)
                for spec, delta_df in deltas
            ),
        )

    @property
    def _tables(self) -> Warehouse:
        return Warehouse(
            self.warehouse.spark, f"{self.warehouse.root}/state/{self.stream}"
        )
