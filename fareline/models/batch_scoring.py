"""Score Arrow batches directly from their columns, without assembling a feature vector per row.

``inputs`` holds a batch's numeric features, followed by its zone indices if the model uses zones.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.models.histograms import Bins, Route, build_bin_matrix, traverse_trees


def of_line(
    inputs: list[np.ndarray], intercept: float, prices: np.ndarray, premiums: np.ndarray
) -> list[np.ndarray]:
    """Return a linear model's predictions as a single-element list."""
    predictions = intercept + sum(
        coef * column for coef, column in zip(prices, inputs, strict=False)
    )
    return [
        (
            predictions + np.append(premiums, 0.0)[inputs[-1]]
            if len(premiums)
            else predictions
        )
    ]


def of_trees(
    inputs: list[np.ndarray],
    bins: Bins,
    routes: dict[int, Route],
    values: list[np.ndarray],
    averaged: bool,
) -> list[np.ndarray]:
    """Return a forest's predictions as a single-element list, or the staged predictions after each boosted tree."""
    total, stages = 0.0, []
    for tree, node_idx, _ in traverse_trees(
        build_bin_matrix(inputs, bins), routes, bins
    ):
        total = total + values[tree][routes[tree].numbers].take(node_idx)
        if not averaged:
            stages.append(total)
    return [total / len(routes)] if averaged else stages


def predict(
    batches: Iterable[pa.RecordBatch],
    formula: Callable,
    zones: list[str],
    kept: Sequence[str],
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Pass through the leading ``kept`` columns and score the remaining columns with ``formula``.

    The last prediction stages are output as the columns ``names``. Rows with an unknown zone are dropped.
    """
    for batch in batches:
        columns = batch.columns
        if zones:
            zone_idx = pc.index_in(columns[-1], pa.array(zones))
            columns = [
                column.filter(zone_idx.is_valid())
                for column in (*columns[:-1], zone_idx)
            ]
        inputs = [
            column.to_numpy(zero_copy_only=False) for column in columns[len(kept) :]
        ]
        if any(np.isnan(column).any() for column in inputs):
            raise ValueError("Features must not be null or NaN")
        if len(inputs[0]):
            yield pa.record_batch(
                [*columns[: len(kept)], *formula(inputs)[-len(names) :]],
                names=[*kept, *names],
            )
