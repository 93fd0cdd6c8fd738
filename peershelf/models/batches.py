"""Process many small groups with NumPy in batches.

A store's model has only a few dozen input rows, so the overhead of one Python call per store would outweigh the fit.
Instead, Spark collects each group into a single row, and a task receives thousands of groups as flat Arrow arrays.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peershelf.functions import aliased_exprs
from peershelf.tuning import spread


class GroupBatch:
    """The concatenated rows of several groups; `sizes` holds the row count of each group."""

    def __init__(self, groups: pa.ListArray):
        self.sizes = groups.value_lengths().to_numpy()
        self.rows = groups.flatten()

    def column(self, name: str) -> np.ndarray:
        values = self.rows.field(name)
        if values.null_count:
            raise ValueError(f"model input {name} has missing values")
        return values.to_numpy(zero_copy_only=False).astype(float)

    def matrix(self, names: Sequence[str]) -> np.ndarray:
        return np.column_stack([self.column(name) for name in names])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[GroupBatch], tuple[np.ndarray, dict]],
    output_ddl: str,
    n_tasks: int = 1,
) -> DataFrame:
    """Apply `kernel` to batches of groups, with each group's rows in a deterministic order. Groups must be small.

    `kernel` returns each output row's group index within the batch, and an array for each column in `output_ddl`.
    The groups are distributed across at least `n_tasks` tasks.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                group_indices, outputs = kernel(GroupBatch(batch["members"]))
                yield pa.record_batch(
                    {
                        **{key: batch[key].take(group_indices) for key in keys},
                        **outputs,
                    },
                    schema=arrow_schema,
                )

    value_columns = ", ".join(column for column in df.columns if column not in keys)
    agg_exprs = aliased_exprs(
        members=f"sort_array(collect_list(struct({value_columns})))"
    )
    return (
        spread(df, *keys, n_tasks=n_tasks)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .mapInArrow(process_batches, schema)
    )
