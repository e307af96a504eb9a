"""Jobs that classify a day or bar as up or down using k-nearest neighbours (k-NN).

Unless a job states otherwise, distance is measured on the opening price only, and the label is
the direction of the same day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    lead,
    max_by,
    struct,
    when,
)

from pricecast.functions.metrics import accuracy_metrics
from pricecast.functions.prices import (
    difference,
    direction_label,
    is_finite,
    is_present,
    inverse_scale,
)
from pricecast.operators.daily import SPREADS, with_direction
from pricecast.operators.lstm.scoring import forecast
from pricecast.operators.neighbors.cells import K, SearchSpec
from pricecast.operators.neighbors.join import (
    knn_join,
    knn_join_earlier,
    knn_join_other_folds,
    neighbors_excluding_self,
)
from pricecast.operators.neighbors.votes import (
    accuracy,
    knn_vote,
    majority_vote,
    neighbor_labels,
    confusion_matrix,
    votes_by_k,
)
from pricecast.operators.ordering import with_position
from pricecast.operators.series import index_series, scaled_series, sliding_windows
from pricecast.operators.splits import (
    chrono_split,
    is_test,
    is_train,
    assign_random_folds,
    random_split,
)
from pricecast.plans.inputs import (
    SYMBOL,
    load_bar_days,
    load_complete_bars,
    load_market_days,
    shared_model,
    load_split_bars,
    load_symbol_days,
)
from pricecast.sources.catalog import read_table
from pricecast.sources.tables import Outputs
from pricecast.sources.workspace import checkpoint
from pricecast.validation import require_positive_ints

VOTE_COLUMNS = ("n_up", "n_down", "prediction")


def split_days(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each day and randomly split each series into train and test sets."""
    days = with_direction(daily_df).select(*keys, "date", "open", "label")
    return checkpoint(random_split(days, "date", keys))


def classify_days(days: DataFrame, keys: Sequence[str] = (), k: int = K) -> DataFrame:
    """Classify every row from ``split_days`` against the training set.

    A training day counts as its own neighbour, which inflates the training accuracy.
    """
    return knn_vote(
        knn_join(days, days.filter(is_train()), SearchSpec("date", keys, k=k))
    )


def market_direction_accuracy(
    spark: SparkSession, data_dir: str, k: int = K
) -> DataFrame:
    """Report train and test accuracy for the market direction classifier."""
    return accuracy(market_direction_votes(spark, data_dir, k), ["split"])


def market_direction_votes(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Return the vote counts and predicted market direction per day, for error analysis."""
    require_positive_ints(k=k)
    days = split_days(load_market_days(spark, data_dir))
    return classify_days(days, k=k).select(
        "date", "split", "open", *VOTE_COLUMNS, "label"
    )


def symbol_direction_accuracy(
    spark: SparkSession, data_dir: str, k: int = K
) -> DataFrame:
    """Report train and test accuracy per instrument, using only that instrument's history."""
    require_positive_ints(k=k)
    days = split_days(load_symbol_days(spark, data_dir), SYMBOL)
    return accuracy(classify_days(days, SYMBOL, k), ["symbol", "split"])


def knn_outcome_counts(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Compute the confusion matrix per instrument and split to reveal prediction bias."""
    bars = load_split_bars(spark, data_dir, SYMBOL, "open", "label")
    neighbors = knn_join(
        bars, bars.filter(is_train()), SearchSpec("bar_id", SYMBOL, k=k)
    )
    return confusion_matrix(knn_vote(neighbors), ["symbol", "split"])


def knn_pooled_predictions(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Classify test bars against the pooled training bars of all instruments, with vote counts."""
    bars = load_split_bars(spark, data_dir, (), "open", "label")
    neighbors = knn_join(
        bars.filter(is_test()), bars.filter(is_train()), SearchSpec("bar_id", k=k)
    )
    return knn_vote(neighbors).select("bar_id", *VOTE_COLUMNS, "label")


def knn_classify_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = K
) -> DataFrame:
    """Predict the day's direction for each opening quote from its instrument's history.

    Upserts into ``predictions`` by ``quote_id``. Quotes that cannot be classified get zero votes.
    """
    quotes = read_table(spark, data_dir, "open_quotes")
    valid_quotes = quotes.filter(is_present("symbol") & is_finite("open"))
    bars = load_complete_bars(spark, data_dir, "symbol", "open", "label")
    votes = knn_vote(
        knn_join(valid_quotes, bars, SearchSpec("bar_id", SYMBOL, k=k), "quote_id")
    ).select(
        "quote_id", *VOTE_COLUMNS, array_max("neighbors.distance").alias("max_distance")
    )
    table = Outputs(spark, out_dir).table("predictions", ["quote_id"])
    predictions = quotes.select("quote_id").join(votes, "quote_id", "left")
    table.upsert(predictions.fillna(0, ["n_up", "n_down"]))
    return table.read()


def knn_leave_one_out_accuracy(
    spark: SparkSession, data_dir: str, k: int = K
) -> DataFrame:
    """Compare each instrument's leave-one-out accuracy with results that include self-matches."""
    bars = load_complete_bars(spark, data_dir, "symbol", "open", "label")
    prediction = majority_vote(neighbors_excluding_self("bar_id", k)["neighbor_label"])
    is_correct_with_self = majority_vote(F.slice(neighbor_labels(), 1, k)) == col(
        "label"
    )
    return (
        knn_join(bars, bars, SearchSpec("bar_id", SYMBOL, k=k).with_spare())
        .withColumn("prediction", prediction)
        .groupBy("symbol")
        .agg(
            *accuracy_metrics(),
            count_if(is_correct_with_self).alias("correct_with_self"),
        )
        .filter(col("n") > 1)
    )


def knn_chrono_accuracy(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Compare accuracy on each instrument's latest bars with a majority-class baseline."""
    bars = load_complete_bars(spark, data_dir, "symbol", "date", "open", "label")
    bars = chrono_split(with_position(bars, SYMBOL, ["date", "bar_id"]))
    bars = checkpoint(bars.drop("date", "idx", "n"))
    train_bars = bars.filter(is_train())
    label = col("label")
    majority_label = (
        (2 * F.sum(label) >= count("*")).cast("int").alias("majority_label")
    )
    baseline_correct_count = when(col("majority_label") == 1, col("ups")).otherwise(
        col("downs")
    )
    return (
        knn_vote(
            knn_join(
                bars.filter(is_test()), train_bars, SearchSpec("bar_id", SYMBOL, k=k)
            )
        )
        .groupBy("symbol")
        .agg(
            *accuracy_metrics(),
            F.sum(label).alias("ups"),
            F.sum(1 - label).alias("downs"),
        )
        .join(train_bars.groupBy("symbol").agg(majority_label), "symbol")
        .withColumn("majority_accuracy", baseline_correct_count / col("n"))
        .drop("ups", "downs")
    )


def knn_k_sweep(spark: SparkSession, data_dir: str, max_k: int = 25) -> DataFrame:
    """Report overall train and test accuracy for each k up to ``max_k``, using one k-NN search."""
    bars = load_split_bars(spark, data_dir, SYMBOL, "open", "label")
    neighbors = knn_join(
        bars, bars.filter(is_train()), SearchSpec("bar_id", SYMBOL, k=max_k)
    )
    return accuracy(
        votes_by_k(neighbors, range(1, max_k + 1), "split", "label"), ["k", "split"]
    )


def knn_cross_validated_k(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    choices: Sequence[int] = (1, 3, 5, 7, 9, 11, 13, 15),
) -> DataFrame:
    """Select the best k per instrument by cross-validation and compare its accuracy with k = 7."""
    bars = load_complete_bars(spark, data_dir, "symbol", "open", "label")
    bars = checkpoint(assign_random_folds(bars, "bar_id", SYMBOL, folds))
    neighbors = knn_join_other_folds(
        bars, SearchSpec("bar_id", SYMBOL, k=max(*choices, K)), folds
    )
    scores = accuracy(
        votes_by_k(neighbors, {*choices, K}, "symbol", "label"), ["symbol", "k"]
    )
    ranking_key = when(col("k").isin(*choices), struct("correct", -col("k")))
    return scores.groupBy("symbol", "n").agg(
        max_by("k", ranking_key).alias("best_k"),
        max_by("accuracy", ranking_key).alias("accuracy"),
        F.max(when(col("k") == K, col("accuracy"))).alias("accuracy_k7"),
    )


def knn_walk_forward(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Classify each bar using only its instrument's earlier days, to avoid look-ahead bias."""
    bars = load_complete_bars(spark, data_dir, "symbol", "date", "open", "label")
    neighbors = knn_join_earlier(bars, SearchSpec("bar_id", SYMBOL, k=k))
    return knn_vote(neighbors).select(
        "bar_id", "symbol", "date", *VOTE_COLUMNS, "label"
    )


def knn_next_day_direction(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """Predict next-day direction from the current day's spreads, on a chronological test set."""
    date_window = Window.partitionBy("symbol").orderBy("date")
    examples = (
        load_bar_days(spark, data_dir)
        .withColumn("next_date", lead("date").over(date_window))
        .withColumn("label", direction_label(lead("close_open").over(date_window)))
        .filter(col("next_date").isNotNull())
        .transform(index_series, SYMBOL)
        .transform(chrono_split)
        .select("symbol", "date", "next_date", *SPREADS, "label", "split")
        .transform(checkpoint)
    )
    search_spec = SearchSpec("date", SYMBOL, SPREADS, k)
    neighbors = knn_join(
        examples.filter(is_test()), examples.filter(is_train()), search_spec
    )
    return knn_vote(neighbors).select(
        "symbol", "date", "next_date", "prediction", "label"
    )


def direction_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test days whose direction is predicted correctly by k-NN, the LSTM and both.

    The LSTM predicts up if its forecast close is at least the day's open.
    """
    predicted_close = inverse_scale(forecast(shared_model(spark, data_dir)))
    days = with_direction(load_bar_days(spark, data_dir)).drop("high", "low", *SPREADS)
    days = checkpoint(scaled_series(days, SYMBOL))
    target_cols = ("date", "open", "label")
    lstm_predictions = checkpoint(
        sliding_windows(days.filter(is_test()), SYMBOL, from_target=target_cols).select(
            "symbol",
            *[col(f"target_{name}").alias(name) for name in target_cols],
            direction_label(difference(predicted_close, "target_open")).alias(
                "lstm_prediction"
            ),
        )
    )
    is_knn_correct, is_lstm_correct = (
        col(c) == col("label") for c in ("prediction", "lstm_prediction")
    )
    return (
        knn_vote(
            knn_join(
                lstm_predictions, days.filter(is_train()), SearchSpec("date", SYMBOL)
            )
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            count_if(is_knn_correct).alias("knn_correct"),
            count_if(is_lstm_correct).alias("lstm_correct"),
            count_if(is_knn_correct & is_lstm_correct).alias("both_correct"),
        )
    )
