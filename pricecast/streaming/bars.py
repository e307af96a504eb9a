"""Streaming jobs for the bar change feed, which contains duplicate and out-of-order updates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    size,
    to_date,
)

from pricecast.functions.prices import (
    PRICES,
    above_range,
    below_range,
    is_finite,
    is_present,
)
from pricecast.operators.bars import (
    BAR_FIELDS,
    VERSION_COLUMNS,
    as_bar_store,
    get_bar_upserts,
    labelled_bars,
    get_active_bars,
    update_version,
    with_finite_prices,
)
from pricecast.operators.buckets import BUCKET, NUM_BUCKETS, Bucketing
from pricecast.operators.daily import daily_features
from pricecast.operators.neighbors.cells import K, SearchSpec
from pricecast.operators.neighbors.join import build_index, neighbors_excluding_self
from pricecast.operators.neighbors.votes import accuracy, knn_vote
from pricecast.operators.series import latest_windows, series_range
from pricecast.operators.skew import broadcast_if_small, salted_join
from pricecast.plans.forecasts import forecast_next_closes
from pricecast.plans.inputs import SYMBOL
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint
from pricecast.streaming.runner import RunningJob, add_to_totals, write_batches


def live_newest_bars(
    updates: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningJob:
    """Upsert each bar's latest version and version count into ``bars``.

    Deleted bars remain in the table as tombstones, flagged ``deleted``.
    """
    latest_df = (
        with_finite_prices(_deduplicate_updates(updates))
        .groupBy("bar_id")
        .agg(F.max(update_version()).alias("bar"), count("*").alias("versions"))
        .select("bar_id", "bar.*", "versions")
        .drop("sent_at")
    )
    bars = (
        Outputs(updates.sparkSession, out_dir)
        .table("bars", ["bar_id"])
        .create(latest_df.schema)
    )
    return RunningJob(
        [write_batches(latest_df, bars, bars.upsert, every, "update")], bars.read
    )


def live_on_time_means(
    updates: DataFrame,
    out_dir: str | None = None,
    every: str | None = None,
    grace_days: int = 2,
) -> RunningJob:
    """Publish daily market ``means`` from bars sent within ``grace_days`` of their date.

    Late updates go to ``late`` to be restated separately, so that published means stabilize.
    Lateness is derived from the update itself, which makes the result independent of batching.
    """
    outputs = Outputs(updates.sparkSession, out_dir)
    valid_updates = _deduplicate_updates(
        with_finite_prices(get_active_bars(updates)).filter(is_present("date"))
    )
    is_late = datediff(to_date("sent_at"), "date") > grace_days

    def compute_daily_means(bars: DataFrame) -> DataFrame:
        latest_df = bars.groupBy("date", "bar_id").agg(
            F.max(update_version()).alias("bar")
        )
        mean_prices = [avg(f"bar.{price}").alias(price) for price in PRICES]
        return latest_df.groupBy("date").agg(count("*").alias("n_bars"), *mean_prices)

    late, on_time = (
        outputs.table(name).create(valid_updates.schema) for name in ("late", "on_time")
    )
    means = outputs.table("means", ["date"]).create(
        compute_daily_means(valid_updates).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late.append(batch_df.filter(is_late), batch_id)
        on_time.append(batch_df.filter(~is_late), batch_id)
        affected_dates = batch_df.filter(~is_late).select("date").distinct()
        # On-time dates are recent, so a range filter lets the scan skip older files.
        bounds = affected_dates.agg(
            F.min("date").cast("string"), F.max("date").cast("string")
        ).first()
        in_range = col("date").between(*[lit(bound).cast("date") for bound in bounds])
        bars = (
            on_time.read()
            .filter(in_range)
            .join(broadcast_if_small(affected_dates), "date", "semi")
        )
        means.upsert(compute_daily_means(bars), batch_id)

    def read_result() -> DataFrame:
        late_counts = late.read().groupBy("date").agg(count("*").alias("n_late"))
        return (
            means.read()
            .join(late_counts, "date", "full")
            .fillna(0, ["n_bars", "n_late"])
        )

    return RunningJob(
        [write_batches(valid_updates, means, process_batch, every)], read_result
    )


def live_direction_accuracy(
    updates: DataFrame,
    history: DataFrame,
    out_dir: str | None = None,
    every: str | None = None,
    k: int = K,
    buckets: int = NUM_BUCKETS,
) -> RunningJob:
    """Classify incoming bars by k-NN against a static history and track accuracy per trading day.

    A correction's neighbors exclude the stored version of the same bar. Votes are appended to
    ``predictions``. The history is indexed into ``buckets``; a batch reads only those it needs.
    """
    outputs = Outputs(updates.sparkSession, out_dir)
    search_spec = SearchSpec("bar_id", SYMBOL, k=k).with_spare()
    index = build_index(labelled_bars(history), search_spec).kept(buckets)
    labelled_updates = _deduplicate_updates(labelled_bars(get_active_bars(updates)))
    predictions = outputs.table("predictions")
    totals = outputs.table("totals", ["date"]).create("date date, n long, correct long")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        votes = checkpoint(
            index.find(batch_df, "update_id")
            .withColumn("neighbors", neighbors_excluding_self("bar_id", k))
            .filter(size("neighbors") > 0)
            .transform(knn_vote)
            .select(
                "update_id", "bar_id", "date", "n_up", "n_down", "prediction", "label"
            )
        )
        predictions.append(votes, batch_id)
        add_to_totals(totals, accuracy(votes, ["date"]).drop("accuracy"), batch_id)

    def read_result() -> DataFrame:
        return totals.read().withColumn("accuracy", col("correct") / col("n"))

    return RunningJob(
        [write_batches(labelled_updates, totals, process_batch, every)], read_result
    )


def live_next_closes(
    updates: DataFrame,
    history: DataFrame,
    model: np.ndarray,
    out_dir: str | None = None,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> RunningJob:
    """Update each instrument's next-close forecast in ``forecasts`` as its bars change.

    A correction can change any past close and therefore the scaler, so an affected instrument's
    forecast is recomputed from the ``bars`` table, or deleted if it no longer qualifies. ``bars``
    is partitioned into ``buckets`` by symbol. The ``homes`` lookup table, bucketed by ``bar_id``,
    holds each bar's symbol and version. A batch reads only the buckets of its own bars and of
    their current and previous symbols.
    """
    outputs = Outputs(updates.sparkSession, out_dir).resume(buckets=buckets)
    by_symbol = Bucketing(SYMBOL, buckets)
    by_bar = Bucketing(["bar_id"], buckets)
    bars, bar_lookup = (
        outputs.table(name, [BUCKET, "bar_id"]) for name in ("bars", "homes")
    )
    forecasts = outputs.table("forecasts", SYMBOL)
    initial_bars = as_bar_store(history.select("bar_id", *BAR_FIELDS))

    def build_bar_lookup(bars_df: DataFrame) -> DataFrame:
        return by_bar.arranged(
            bars_df.select("bar_id", *VERSION_COLUMNS, "symbol", "origin")
        )

    def compute_forecasts(bars_df: DataFrame) -> DataFrame:
        windows = latest_windows(
            daily_features(get_active_bars(bars_df), SYMBOL), SYMBOL
        )
        return forecast_next_closes(windows, model).select(
            "symbol", "days", "last_date", "forecast_close"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bar_lookup.has_batch(batch_id):
            return
        bar_ids = broadcast_if_small(batch_df.select("bar_id").distinct())
        stored_versions = by_bar.touched(bar_lookup.read(), batch_df).join(
            bar_ids, "bar_id", "semi"
        )
        upserts = checkpoint(get_bar_upserts(stored_versions, batch_df))
        changed_bars = upserts.select(*initial_bars.columns)
        previous_keys = upserts.select("bar_id", col("previous_symbol").alias("symbol"))
        symbols = (
            changed_bars.select("symbol")
            .union(previous_keys.select("symbol"))
            .dropna()
            .distinct()
        )
        affected_symbols = broadcast_if_small(symbols)
        bars.upsert(
            by_symbol.arranged(changed_bars),
            batch_id,
            replacing=by_symbol.marked(previous_keys),
        )
        current_bars = by_symbol.touched(bars.read(), symbols).join(
            affected_symbols, "symbol", "semi"
        )
        forecasts.upsert(
            compute_forecasts(current_bars), batch_id, replacing=affected_symbols
        )
        # Commit the lookup last, so that a replayed batch still reads the pre-batch versions.
        bar_lookup.upsert(build_bar_lookup(changed_bars), batch_id)

    stored_bars = bars.read_or_build(lambda: by_symbol.arranged(initial_bars), [BUCKET])
    bar_lookup.read_or_build(lambda: build_bar_lookup(stored_bars), [BUCKET])
    forecasts.read_or_build(lambda: compute_forecasts(stored_bars))
    return RunningJob(
        [write_batches(updates, forecasts, process_batch, every)], forecasts.read
    )


def live_scaler_drift(
    updates: DataFrame,
    history: DataFrame,
    out_dir: str | None = None,
    every: str | None = None,
) -> RunningJob:
    """Count incoming closes outside each instrument's fitted range in the ``drift`` table.

    A high count means that the scaler needs refitting. ``scalers`` is fitted only once.
    """
    outputs = Outputs(updates.sparkSession, out_dir)
    scalers = outputs.table("scalers").read_or_build(
        lambda: series_range(daily_features(history, SYMBOL), SYMBOL)
    )
    closes = get_active_bars(updates).filter(is_present("symbol") & is_finite("close"))
    closes = _deduplicate_updates(closes.select("update_id", "symbol", "close"))

    def aggregate_drift(joined_df: DataFrame) -> DataFrame:
        return joined_df.groupBy("symbol", "lo", "hi").agg(
            count("*").alias("n"),
            F.min("close").alias("seen_lo"),
            F.max("close").alias("seen_hi"),
            count_if(below_range("close")).alias("n_below"),
            count_if(above_range("close")).alias("n_above"),
        )

    drift = outputs.table("drift", SYMBOL).create(
        aggregate_drift(closes.join(scalers, "symbol")).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats = checkpoint(
            aggregate_drift(salted_join(batch_df, scalers, SYMBOL, "update_id", "left"))
        )
        add_to_totals(
            drift, stats, batch_id, lo=F.min, hi=F.max, seen_lo=F.min, seen_hi=F.max
        )

    return RunningJob([write_batches(closes, drift, process_batch, every)], drift.read)


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])
