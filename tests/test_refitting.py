"""Test stored models and retraining jobs against the single-window reference LSTM."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pricecast.operators.lstm import cell, pooled
from pricecast.operators.lstm.optimizers import (
    FitState,
    TrainingConfig,
    gradient_sums,
    head_moments,
    loss_sums,
    iter_forward_batches,
)
from pricecast.operators.lstm.weights import (
    check_models,
    load_model,
    lstm_init,
    to_weights_table,
    pack_models,
    unpack_models,
)
from pricecast.plans import refitting
from pricecast.plans.forecasts import next_day_close_forecast
from pricecast.sources.catalog import SCHEMAS, read_table
from pricecast.sources.frames import create_small_df
from pricecast.sources.tables import Journal, Outputs
from tests import odd_tables
from tests import plain_lstm as plain
from tests.odd_tables import OWN_MODELS, SHARED_MODEL, labelled_windows
from tests.support import NAN, SimulatedCrash, assert_rows, collect_rows

TRAINED_SERIES = (1, 2, 3, 5)


def test_single_unit_model_matches_hand_computed_values():
    model = np.array([0.5, 0.5, 0.0] * 4 + [1.0, 0.0])
    x = np.array([[9, 0.5, 1], [-4, 0.5, 1]])
    assert cell.predict(model, x) == pytest.approx([0.238571370] * 2)
    trace = cell.forward(model, x[:1])
    gradients = cell.exact_gradient(model, trace, cell.output(model, trace) - 1)
    assert gradients[-2:] == pytest.approx([-0.181655071, -0.761428630])


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_reused_buffers_do_not_leak_state_between_batches(dtype):
    rng = np.random.default_rng(0)
    buffers = cell.Buffers()
    for units, count in [(15, 600), (4, 37), (15, 1), (8, 500)]:
        model = FitState(TrainingConfig(units)).parameters.astype(dtype)
        x = rng.random((count, 10))
        gradient_sums(
            model,
            iter_forward_batches(
                model, np.full((512, 10), NAN), np.zeros(512), buffers
            ),
        )
        actual = gradient_sums(model, iter_forward_batches(model, x, x[:, 0], buffers))
        assert (
            actual.tolist()
            == gradient_sums(model, iter_forward_batches(model, x, x[:, 0])).tolist()
        )


@pytest.mark.filterwarnings("error")
def test_large_float64_batch_avoids_tanh_and_saturates_without_warnings(monkeypatch):
    model = plain.random_model(15, 0)
    gates = [np.hstack([model[f"w_{gate}"], model[f"b_{gate}"]]) for gate in "figo"]
    parameters = np.concatenate([*gates, model["w_y"], model["b_y"]], axis=None)
    x = (
        np.random.default_rng(0).random((60, 10))
        * np.c_[[0, 1e-9, 1, -5, 1e6, -1e30] * 10]
    )
    with np.errstate(over="ignore"):
        expected = [plain.forecast(model, window) for window in x]
    monkeypatch.delattr(np, "tanh")
    assert cell.predict(parameters, x) == pytest.approx(expected, abs=1e-13)


def test_backpropagation_stops_at_first_timestep(monkeypatch):
    model = FitState(TrainingConfig()).single_precision
    product_shapes = []
    matmul = np.matmul
    trace = cell.forward(model, np.ones((40, 10)))
    monkeypatch.setattr(
        np, "matmul", lambda *operands: product_shapes.append(matmul(*operands).shape)
    )
    cell.exact_gradient(model, trace, np.ones(40, np.float32))
    assert product_shapes.count((15, 40)) == len(trace.gates) - 1


def test_second_pass_does_not_reallocate_state_buffers():
    model = FitState(TrainingConfig()).single_precision
    x = np.ones((500, 10))
    buffers = cell.Buffers()
    gradient_sums(model, iter_forward_batches(model, x, x[:, 0], buffers))
    tracemalloc.start()
    gradient_sums(model, iter_forward_batches(model, x, x[:, 0], buffers))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < cell.forward(model, x).gates.nbytes / 4


def test_small_pool_does_not_use_all_shuffle_partitions(spark, monkeypatch, setting):
    setting("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(pooled, "BLOCK_WINDOWS", 2)
    windows_df = spark.range(400).selectExpr(
        "id", "'train' as split", "array(1d, 2d) as x", "3d as y"
    )
    with pooled.WindowPools(windows_df, "split", ["id"]) as pools:
        model = np.zeros(cell.parameter_count(1))
        assert pools.totals([pooled.AggregationRequest("train", loss_sums, model)])[
            0
        ].tolist() == [400, 1800]
        assert pools._blocks.rdd.getNumPartitions() == 8


@pytest.mark.parametrize(("count", "passes"), [(1003, 1), (513, 2)])
def test_block_forward_pass_matches_batched_sums(spark, count, passes):
    def count_passes(parameters, batches):
        return np.array([float(sum(1 for _ in batches))])

    columns = (
        "id",
        "'train' as split",
        "array(1d, sin(id), cos(id)) as x",
        "id / 1e3 as y",
    )
    windows_df = spark.range(count).selectExpr(*columns)
    model = FitState(TrainingConfig(8)).single_precision
    aggregators = count_passes, head_moments, gradient_sums
    requests = [
        pooled.AggregationRequest("train", aggregator, model)
        for aggregator in aggregators
    ]
    with pooled.WindowPools(windows_df, "split", ["id"]) as pools:
        pass_count, moments, sums = (total.tolist() for total in pools.totals(requests))
    x, y = map(np.array, zip(*collect_rows(windows_df.select("x", "y"))))
    assert pass_count == [passes]
    assert moments == head_moments(model, iter_forward_batches(model, x, y)).tolist()
    assert (
        sums[2:] == gradient_sums(model, iter_forward_batches(model, x, y))[2:].tolist()
    )


@pytest.mark.parametrize("count", [1003, 1025, 1060])
def test_large_model_splits_block_into_batches_with_identical_sums(
    spark, monkeypatch, count
):
    def count_oversized_batches(parameters, batches):
        return np.array([float(sum(len(y) > 640 for _, _, y in batches))])

    monkeypatch.setattr(pooled, "BLOCK_WINDOWS", count)
    columns = "transform(sequence(1, 10), t -> sin(id + t)) as x", "id / 1e3 as y"
    windows_df = spark.range(count).selectExpr("id", "'train' as split", *columns)
    model = FitState(TrainingConfig()).single_precision
    aggregators = (count_oversized_batches, head_moments, gradient_sums)
    requests = [
        pooled.AggregationRequest("train", aggregator, model)
        for aggregator in aggregators
    ]
    with pooled.WindowPools(windows_df, "split", ["id"]) as pools:
        oversized_count, moments, sums = (
            total.tolist() for total in pools.totals(requests)
        )
    x, y = map(np.array, zip(*collect_rows(windows_df.select("x", "y"))))
    assert oversized_count == [0] and sums[0] == count
    assert moments == head_moments(model, iter_forward_batches(model, x, y)).tolist()
    assert (
        sums[2:] == gradient_sums(model, iter_forward_batches(model, x, y))[2:].tolist()
    )


def test_head_inputs_require_storing_only_last_timestep():
    model = FitState(TrainingConfig()).single_precision
    x = np.random.default_rng(0).random((500, 10))
    full_trace = cell.forward(model, x)
    last_step_trace = cell.forward(model, x, keep_steps=False)
    assert last_step_trace.head_inputs.tolist() == full_trace.head_inputs.tolist()
    assert last_step_trace.gates.tolist() == full_trace.gates[-1:].tolist()


def test_similar_sized_batches_reuse_buffer_views(monkeypatch):
    model = FitState(TrainingConfig()).single_precision
    x = np.random.default_rng(0).random((512, 10))
    expected = gradient_sums(model, iter_forward_batches(model, x[:500], x[:500, 0]))
    buffers = cell.Buffers()
    for _ in range(2):
        gradient_sums(model, iter_forward_batches(model, x * NAN, x[:, 0], buffers))
    monkeypatch.delattr(cell, "by_gate")
    actual = gradient_sums(
        model, iter_forward_batches(model, x[:500], x[:500, 0], buffers)
    )
    assert actual.tolist() == expected.tolist()


def test_partitions_are_ordered_by_descending_block_count(spark, monkeypatch, setting):
    setting("spark.sql.shuffle.partitions", "8")
    monkeypatch.setattr(pooled, "BLOCK_WINDOWS", 30)
    windows_df = spark.range(3000).selectExpr(
        "id", "id % 3 as pool", "array(1d, 2d) as x", "3d as y"
    )
    with pooled.WindowPools(windows_df, "pool", ["id"]) as pools:
        blocks_per_partition = sorted(
            collect_rows(pools._blocks.groupBy(spark_partition_id()).count())
        )
    sizes = [block_count for _, block_count in blocks_per_partition]
    assert (
        sum(sizes) == 102
        and sizes == sorted(sizes, reverse=True)
        and sizes[0] > sizes[-1]
    )


def test_complete_models_round_trip_through_packing(spark, odd_data, tiny_limits):
    packed_df = pack_models(
        read_table(spark, odd_data, "series_weights"), ["series_id"]
    )
    expected = [
        row for key, model in OWN_MODELS.items() for row in plain.to_rows(model, key)
    ]
    assert_rows(unpack_models(packed_df, ["series_id"]), expected)
    shared_model = load_model(read_table(spark, odd_data, "shared_weights"))
    assert_rows(to_weights_table(spark, shared_model), plain.to_rows(SHARED_MODEL))


def test_duplicate_parameter_does_not_mask_missing_parameter(spark):
    rows = plain.to_rows(SHARED_MODEL, 1)
    weights_df = create_small_df(spark, rows[1:] + rows[1:2], SCHEMAS["series_weights"])
    assert_rows(check_models(weights_df, ["series_id"]), [(1, 2, 1, 1, 0, False)])
    assert pack_models(weights_df, ["series_id"]).isEmpty()


def test_next_day_forecast_is_idempotent_and_reports_skipped_symbols(
    spark, odd_data, out_dir
):
    outputs = Outputs(spark, out_dir)
    next_day_close_forecast(spark, odd_data, out_dir)
    forecasts = collect_rows(next_day_close_forecast(spark, odd_data, out_dir))
    assert_rows(outputs.table("forecasts").read(), forecasts)
    skip_reasons = dict(
        collect_rows(outputs.table("left_out").read().select("symbol", "reason"))
    )
    assert skip_reasons == {"FLAT": "constant"} | dict.fromkeys(
        ["", "B", "ONE"], "too_short"
    )


def test_initial_weights_are_uniform_and_depend_only_on_seed_and_series(
    spark, odd_data
):
    weights_df = refitting.lstm_init_weights(spark, odd_data)
    assert_rows(
        check_models(weights_df, ["series_id"]),
        [(n, 15, 0, 0, 0, True) for n in range(1, 7)],
    )
    assert weights_df.select("value").distinct().count() == 6 * 1036

    series_3_rows = collect_rows(weights_df.filter("series_id = 3"))
    gate_weights = np.array(
        [row[-1] for row in series_3_rows if row[1] in ("w_f", "w_i", "w_g", "w_o")]
    )
    assert (
        0 <= gate_weights.min()
        and gate_weights.max() < 0.25 < max(row[-1] for row in series_3_rows) < 1
    )
    assert (gate_weights.mean(), gate_weights.std()) == pytest.approx(
        (0.125, 0.072), abs=0.01
    )

    series_3_df = spark.range(3, 4).toDF("series_id")
    assert_rows(lstm_init(series_3_df, ["series_id"]), series_3_rows)
    assert not set(collect_rows(lstm_init(series_3_df, ["series_id"], seed=24))) & set(
        series_3_rows
    )
    centered_df = lstm_init(series_3_df, ["series_id"], hidden=3, scheme="centered")
    min_weight, max_weight = centered_df.agg(F.min("value"), F.max("value")).first()
    assert -0.5 <= min_weight < 0 < max_weight < 0.5


def test_gradient_is_exact_and_summed_without_shuffling_windows(spark, odd_data, plans):
    windows = labelled_windows("train")
    expected = plain.to_rows(plain.gradient(SHARED_MODEL, windows))
    assert_rows(
        refitting.lstm_gradients(spark, odd_data),
        [(*r, len(windows)) for r in expected],
    )
    (plan,) = [plan for plan in plans if "MapInArrow" in plan]
    assert "Exchange" not in plan.partition("MapInArrow")[2]


def test_train_step_is_idempotent_and_retains_previous_weights(
    spark, odd_data, out_dir, tiny_limits
):
    def apply_train_step(models):
        return {
            key: plain.apply_gradient_step(
                model, plain.gradient(model, labelled_windows("train", key)), 0.1
            )
            for key, model in models.items()
        }

    step_1_models = apply_train_step(OWN_MODELS)
    for step, models in [
        (1, step_1_models),
        (1, step_1_models),
        (2, apply_train_step(step_1_models)),
    ]:
        expected = [
            row for key, model in models.items() for row in plain.to_rows(model, key)
        ]
        assert_rows(refitting.lstm_train_step(spark, odd_data, out_dir, step), expected)
    outputs = Outputs(spark, out_dir)
    assert outputs.table("weights").read(version=1).count() == len(
        odd_tables.series_weights()
    )
    assert_rows(
        outputs.table("skipped").read().select("series_id"), zip([3, 4, 5, 7, 8])
    )


def test_adam_resumes_exactly_after_crash(spark, odd_data, out_dir, monkeypatch):
    windows, model, losses = labelled_windows("train"), SHARED_MODEL, []
    first_moment = second_moment = dict.fromkeys(model, 0.0)
    for t in range(1, 5):
        losses.append((t, plain.loss(model, windows)))
        gradients = plain.gradient(model, windows)
        first_moment = {n: 0.9 * first_moment[n] + 0.1 * gradients[n] for n in model}
        second_moment = {
            n: 0.999 * second_moment[n] + 0.001 * gradients[n] ** 2 for n in model
        }
        scale = {
            n: (1 - 0.9**t) * (np.sqrt(second_moment[n] / (1 - 0.999**t)) + 1e-8)
            for n in model
        }
        model = plain.apply_gradient_step(
            model, {n: first_moment[n] / scale[n] for n in model}, 0.02
        )

    def crash_on_third_epoch(journal, record, original_add=Journal.add):
        if len(record.get("history", [])) == 3:
            raise SimulatedCrash
        original_add(journal, record)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Journal, "add", crash_on_third_epoch)
        refitting.lstm_fit_resumable(spark, odd_data, out_dir, epochs=4)
    outputs = Outputs(spark, out_dir)
    for _ in range(2):
        weights_df = refitting.lstm_fit_resumable(spark, odd_data, out_dir, epochs=4)
        assert_rows(weights_df, plain.to_rows(model))
        assert_rows(outputs.table("losses").read(), losses)
    assert len(outputs.journal("state")) == 4


@pytest.mark.parametrize(("block", "fan_in"), [(1024, 128), (7, 2)])
def test_validation_curve_has_train_loss_before_step_and_test_loss_after(
    spark, odd_data, monkeypatch, block, fan_in
):
    monkeypatch.setattr(pooled, "BLOCK_WINDOWS", block)
    monkeypatch.setattr(pooled, "FAN_IN", fan_in)
    train = labelled_windows("train")
    test = labelled_windows("test")
    model, expected = SHARED_MODEL, []
    for epoch in (1, 2, 3):
        previous_model = model
        model = plain.apply_gradient_step(model, plain.gradient(model, train), 0.1)
        expected.append(
            (epoch, plain.loss(previous_model, train), plain.loss(model, test))
        )
    assert_rows(refitting.lstm_validation_curve(spark, odd_data, epochs=3), expected)


def test_legacy_update_rule_matches_sequential_reference(spark, odd_data):
    expected = []
    for series_id in TRAINED_SERIES:
        model = SHARED_MODEL
        for x, y in labelled_windows("train", series_id):
            model = plain.apply_gradient_step(
                model, plain.legacy_direction(model, x, y), 0.1
            )
        expected += plain.to_rows(model, series_id)
    assert_rows(refitting.lstm_original_rule_epoch(spark, odd_data), expected)


def test_training_is_noop_on_empty_input(spark, no_data):
    initial_weights = plain.to_rows(SHARED_MODEL)
    assert_rows(
        refitting.lstm_gradients(spark, no_data),
        [(*r[:3], 0.0, 0) for r in initial_weights],
    )
    assert_rows(refitting.lstm_fit_resumable(spark, no_data), initial_weights)
    curve_df = refitting.lstm_validation_curve(spark, no_data)
    assert_rows(curve_df, [(epoch, 0.0, None) for epoch in range(1, 11)])
    assert refitting.lstm_init_weights(spark, no_data).isEmpty()
    assert refitting.lstm_train_step(spark, no_data).isEmpty()
    assert refitting.lstm_fit_per_series(spark, no_data).isEmpty()
    assert refitting.lstm_original_rule_epoch(spark, no_data).isEmpty()
