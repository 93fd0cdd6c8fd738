"""Train and score several models per store in a single pass over the model frame."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peershelf.keys import STORE_LINE_KEY
from peershelf.models.batches import GroupBatch, map_groups


class ModelSpec(NamedTuple):
    """A model and its inputs. `score(x, y, is_test, sizes)` returns a probability per test row, or NaN if unscored."""

    score: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    features: Sequence[str]
    target: str


def score_test_rows(
    frame: DataFrame,
    specs: Mapping[str, ModelSpec],
    passthrough_cols: Sequence[str],
    n_tasks: int = 1,
) -> DataFrame:
    """Return the "test" rows with one probability column per spec, fitted on the same store's "train" rows.

    `passthrough_cols` are copied to the output; the first must uniquely identify a row within its store. Test
    labels are masked to prevent leakage. Stores are partitioned across at least `n_tasks` tasks.
    """

    def score_batch(batch: GroupBatch) -> tuple[np.ndarray, dict]:
        is_test = batch.column("is_test") > 0
        output = {
            name: batch.rows.field(name).filter(is_test) for name in passthrough_cols
        }
        for name, (score, features, target) in specs.items():
            x = batch.matrix([f"x_{feature}" for feature in features])
            y = batch.column(f"y_{target}")
            output[name] = pa.array(score(x, y, is_test, batch.sizes), from_pandas=True)
        return np.repeat(np.arange(len(batch.sizes)), batch.sizes)[is_test], output

    input_exprs = [
        f"{feature} AS x_{feature}"
        for spec in specs.values()
        for feature in spec.features
    ]
    input_exprs += [
        f"if(split = 'test', 0, {spec.target}) AS y_{spec.target}"
        for spec in specs.values()
    ]
    input_df = frame.selectExpr(
        *STORE_LINE_KEY,
        "split = 'test' AS is_test",
        *passthrough_cols,
        *dict.fromkeys(input_exprs),
    )
    dtypes = dict(frame.dtypes)
    schema_fields = [
        *(f"{name} {dtypes[name]}" for name in passthrough_cols),
        *(f"{name} double" for name in specs),
    ]
    return map_groups(
        input_df, STORE_LINE_KEY, score_batch, ", ".join(schema_fields), n_tasks
    )
