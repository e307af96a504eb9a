"""Distributed training on windows partitioned across the cluster.

Windows stay cached on the executors. Each pass sends the parameters to the executors and collects
one small vector of sums per model. Several models share a pass.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricecast.functions.arrays import optimization_barrier
from pricecast.operators.lstm import cell
from pricecast.operators.lstm.optimizers import (
    ADAM_RATE,
    EPOCHS,
    HEAD_ONLY_AGGREGATIONS,
    Adam,
    Batch,
    FitState,
    TrainingConfig,
    gradient_sums,
    head_moments,
    loss_sums,
    iter_forward_batches,
)
from pricecast.operators.matrices import to_lists, to_matrix
from pricecast.operators.skew import task_count
from pricecast.session import default_settings
from pricecast.sources.frames import create_small_df
from pricecast.sources.tables import Journal
from pricecast.validation import (
    require_choice,
    require_positive_ints,
    require_valid_learning_rate,
)

BLOCK_WINDOWS = 1024
MAX_FUSED_BATCHES = 3
# Above this trace size, CPU cache misses outweigh the savings from fewer NumPy calls.
TRACE_BYTES = 3 << 20
# Task startup costs as much as processing several blocks and recurs every epoch, so a core gets
# more than TASKS_PER_CORE tasks only if each has BLOCKS_PER_TASK blocks.
TASKS_PER_CORE = 2
BLOCKS_PER_TASK = 256
MAX_POOLS = 1_000
# Partial sums are tree-aggregated so that no process merges more partitions than this.
FAN_IN = 128
SUMS_SCHEMA = "request int, sums array<double>"
# Small Arrow batches let a task process its first blocks while Spark is still sending the rest.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


class AggregationRequest(NamedTuple):
    """An aggregation, such as ``gradient_sums``, over one pool's windows at given parameters."""

    pool: Hashable
    summand: Callable[..., np.ndarray]
    parameters: np.ndarray


class TrainingPlan(NamedTuple):
    """A model's training pool, training settings and optional validation pool."""

    pool: Hashable
    settings: TrainingConfig
    held_out: Hashable = None


class EpochLoss(NamedTuple):
    """An epoch's total training loss before the update and total validation loss after it."""

    epoch: int
    train_loss: float
    valid_loss: float | None


class WindowPools:
    """Context manager that caches labelled windows in blocks for repeated passes.

    ``pool_col`` assigns each window to a pool, and ``id_cols`` identify it within that pool. A
    pool's blocks and their sums depend only on that pool's own windows.
    """

    def __init__(self, windows: DataFrame, pool_col: str, id_cols: Sequence[str]):
        # Without the barrier, Spark would drop a constant pool from the grouping and shuffle again.
        windows = windows.withColumn("_pool", optimization_barrier(col(pool_col)))
        self.sizes = dict(windows.groupBy("_pool").count().take(MAX_POOLS + 1))
        if len(self.sizes) > MAX_POOLS:
            raise ValueError(
                f"more than {MAX_POOLS} pools; train them in groups, or by key"
            )

        blocks = {
            pool: math.ceil(size / BLOCK_WINDOWS) for pool, size in self.sizes.items()
        }
        block_count = coalesce(
            *[when(col("_pool") == pool, count) for pool, count in blocks.items()],
            lit(1),
        )
        self._partitions = _tasks_per_pass(windows.sparkSession, sum(blocks.values()))
        self._shares = _order_partitions_by_size(windows, blocks, self._partitions)
        task_ids = expr(f"array({', '.join(map(str, np.argsort(self._shares)))})")
        to_binary = arrow_udf(_lists_to_binary, "binary")
        self._blocks = (
            windows.withColumn("_block", pmod(xxhash64(*id_cols), block_count))
            .withColumn("_task", task_ids[_block_partition_id(self._partitions)])
            .repartitionById(self._partitions, "_task")
            .groupBy("_task", "_pool", "_block")
            .agg(sort_array(collect_list(struct("y", "x"))).alias("_windows"))
            .select("_pool", flatten("_windows.x").alias("x"), "_windows.y")
            .select("_pool", to_binary("x").alias("x"), to_binary("y").alias("y"))
            .persist()
        )

    def __enter__(self) -> WindowPools:
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def totals(self, requests: Sequence[AggregationRequest]) -> list[np.ndarray]:
        """Compute all requested aggregations in one pass. Empty pools return zeros."""
        totals = [request.summand(request.parameters, []) for request in requests]
        if not any(request.pool in self.sizes for request in requests):
            return totals

        def sum_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int, np.ndarray]]:
            buffers = cell.Buffers()
            for batch in batches:
                for pool, *block in zip(
                    batch["_pool"].to_pylist(), batch["x"], batch["y"]
                ):
                    x, y = (np.frombuffer(values.as_buffer()) for values in block)
                    x = x.reshape(len(y), -1)
                    for request_id, (request_pool, agg_fn, parameters) in enumerate(
                        requests
                    ):
                        if request_pool == pool:
                            keep_steps = agg_fn not in HEAD_ONLY_AGGREGATIONS
                            traces = _forward_block(
                                parameters, x, y, buffers, keep_steps
                            )
                            yield request_id, agg_fn(parameters, traces)

        sums = self._blocks.mapInArrow(
            lambda batches: _sum_by_request(sum_blocks(batches)), SUMS_SCHEMA
        )
        num_partitions = self._partitions
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            sums = sums.repartition(num_partitions).mapInArrow(
                _merge_partial_sums, SUMS_SCHEMA
            )
        with default_settings(sums.sparkSession, _SMALL_ARROW_BATCH_CONF):
            rows = sums.withColumn("task", spark_partition_id()).collect()
        # Sum in logical partition order so that task order cannot affect floating-point rounding.
        for request_id, partial_sum, _ in sorted(
            rows, key=lambda row: self._shares[row.task]
        ):
            totals[request_id] += partial_sum
        return totals


def mean_gradient(windows: DataFrame, model: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the mean loss gradient over labelled windows (zero if empty) and the window count.

    A single aggregation needs no block layout: each task sums its input and Spark merges the sums.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = (
            iter_forward_batches(model, to_matrix(batch["x"]), batch["y"].to_numpy())
            for batch in batches
        )
        return _sum_by_request((0, gradient_sums(model, traces)) for traces in passes)

    partials = windows.select("x", "y").mapInArrow(sum_partition, SUMS_SCHEMA)
    sums = gradient_sums(model, [])
    for pos, total in (
        partials.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    ):
        sums[pos] = total
    return sums[2:] / max(sums[0], 1), int(sums[0])


def lstm_descend(
    pools: WindowPools,
    start: np.ndarray,
    epochs: int = EPOCHS,
    learning_rate: float = ADAM_RATE,
    optimizer: str = "adam",
    journal: Journal | None = None,
) -> tuple[np.ndarray, list[EpochLoss]]:
    """Continue training a model with one full-batch gradient step per epoch on the 'train' pool.

    The 'test' pool, if present, provides the validation loss. With a ``journal``, the full state
    is checkpointed after each epoch, and training resumes from the last saved epoch.
    """
    require_positive_ints(epochs=epochs)
    require_valid_learning_rate(learning_rate)
    require_choice("optimizer", optimizer, ("adam", "plain"))
    model, adam, history = start, Adam(), []
    if journal is not None and (saved := journal.read(min(len(journal), epochs))):
        model = np.array(saved["model"])
        history = [EpochLoss(*row) for row in saved["history"]]
        adam = Adam(len(history), np.array(saved["mean"]), np.array(saved["square"]))
    if len(history) == epochs:
        return model, history

    (train_sums,) = pools.totals([AggregationRequest("train", gradient_sums, model)])
    for epoch in range(len(history) + 1, epochs + 1):
        gradient = train_sums[2:] / max(train_sums[0], 1)
        train_loss = float(train_sums[1])
        direction = adam.direction(gradient) if optimizer == "adam" else gradient
        model = model - learning_rate * direction
        # One pass computes this epoch's validation loss and the next epoch's gradient.
        next_pool = "train" if epoch < epochs else None
        requests = [
            AggregationRequest(next_pool, gradient_sums, model),
            AggregationRequest("test", loss_sums, model),
        ]
        train_sums, (valid_count, valid_loss) = pools.totals(requests)
        history.append(
            EpochLoss(epoch, train_loss, float(valid_loss) if valid_count else None)
        )
        if journal is not None:
            state = {"model": model, "mean": adam.mean, "square": adam.square}
            journal.add(
                {
                    "history": history,
                    **{k: np.array(v).tolist() for k, v in state.items()},
                }
            )
    return model, history


def lstm_fit(
    pools: WindowPools, plans: Mapping[Hashable, TrainingPlan]
) -> Iterator[tuple[Hashable, FitState]]:
    """Train new models in shared passes, yielding ``(name, fit)`` as soon as each finishes.

    Each epoch is one pass that computes the head moments for the current gates and the gradient
    for the previous epoch, whose head is now solved. Delaying the gradient by one epoch is
    harmless, but computing it with a stale head stalls training. Empty pools produce no model.
    """
    fits = {
        name: FitState(plan.settings)
        for name, plan in plans.items()
        if plan.pool in pools.sizes
    }
    solved = {}
    while fits:
        requests = []
        for name, fit in fits.items():
            (pool, _, held_out), current = plans[name], fit.single_precision
            requests += [
                AggregationRequest(pool, head_moments, current),
                AggregationRequest(held_out, head_moments, current),
                AggregationRequest(
                    pool if name in solved else None,
                    gradient_sums,
                    solved.get(name, current),
                ),
            ]
        results = batched(pools.totals(requests), 3)
        for (name, fit), (moments, held_out, sums) in zip(list(fits.items()), results):
            fit.solve_head(moments)
            fit.record_held_out(held_out)
            solved[name] = fit.single_precision
            if fit.finished:
                yield name, fits.pop(name)
            elif sums[0]:
                fit.step_gates(sums[2:])


def _tasks_per_pass(spark: SparkSession, blocks: int) -> int:
    base_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(
        task_count(spark), max(base_tasks, blocks // BLOCKS_PER_TASK), blocks or 1
    )


def _block_partition_id(num_partitions: int) -> Column:
    """Return a block's logical partition ID. Each logical partition maps to one task."""
    return pmod(F.hash("_pool", "_block"), num_partitions)


def _order_partitions_by_size(
    windows: DataFrame, blocks: Mapping[Hashable, int], num_partitions: int
) -> list[int]:
    """Sort partition IDs by descending block count. Running the largest first balances the load."""
    schema = windows.select("_pool").schema.toNullable().add("blocks", "long")
    pools_df = create_small_df(windows.sparkSession, list(blocks.items()), schema)
    blocks_df = pools_df.withColumn(
        "_block", explode(sequence(lit(0), col("blocks") - 1))
    )
    sizes = dict(
        blocks_df.groupBy(_block_partition_id(num_partitions)).count().collect()
    )
    return sorted(
        range(num_partitions), key=lambda partition_id: -sizes.get(partition_id, 0)
    )


def _forward_block(
    parameters: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    buffers: cell.Buffers,
    keep_steps: bool,
) -> Iterator[Batch]:
    """Like ``iter_forward_batches``, for one block, with batch sizes tuned to the model size."""
    for rows in _fused_batch_slices(len(y), cell.trace_bytes(parameters, x.shape[1])):
        trace = cell.forward(
            parameters, x[rows], buffers=buffers, keep_steps=keep_steps
        )
        yield trace, x[rows], y[rows]


def _fused_batch_slices(windows: int, window_bytes: int) -> list[slice]:
    """Fuse batches while their trace stays small, since NumPy call overhead is much of a small
    model's cost. A short final batch is merged into the previous slice for the same reason. A
    single-window final batch stays separate, because its gradient is summed differently.
    """
    batch_size = cell.BATCH_WINDOWS
    fused_size = batch_size * min(
        max(TRACE_BYTES // (batch_size * window_bytes), 1), MAX_FUSED_BATCHES
    )
    boundaries = {0, *range(0, windows - batch_size // 4, fused_size), windows}
    if windows % batch_size == 1:
        boundaries.add(windows - 1)
    return [slice(*bounds) for bounds in pairwise(sorted(boundaries))]


def _lists_to_binary(lists: pa.Array) -> pa.Array:
    """Serialize lists of doubles to bytes, so each pass copies them in bulk, not per element."""
    return pa.array([row.values.to_numpy().tobytes() for row in lists], pa.binary())


def _sum_by_request(sums: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(float)
    for request_id, partial_sum in sums:
        totals[request_id] = totals[request_id] + partial_sum
    for request_id, total in totals.items():
        columns = [pa.array([request_id], pa.int32()), to_lists(total[None])]
        yield pa.record_batch(columns, ["request", "sums"])


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    return _sum_by_request(
        (request_id.as_py(), sums.values.to_numpy()) for request_id, sums in rows
    )
