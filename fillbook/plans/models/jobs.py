"""Jobs that segment accounts and forecast the outcome and holding time of new trades.

Forecast models are trained on trades closed before ``train_until`` and evaluated on later ones.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.analytics.results import is_win
from fillbook.functions.times import timestamp_literal, seconds_between
from fillbook.models import forecast, segments
from fillbook.models.stored import save_model_fields
from fillbook.operators.trades import TRADE_KEY, filter_fully_priced
from fillbook.plans.inputs import Inputs, Outputs
from fillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


def trader_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into five trading styles. Writes ``segment_model`` to score new accounts."""
    features = materialize(
        segments.build_account_features(Inputs(spark, data_dir).trades()), "styles"
    )
    model = segments.SegmentModel.fit(features)
    model.save(spark, Outputs(spark, out_dir).path("segment_model"))
    return model.assign(features)


def trade_outcome_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime,
) -> DataFrame:
    """Train a model to predict a new trade's win probability, and score the held-out trades.

    Writes ``outcome_model``, including a ``score`` for both the model and the baseline.
    """
    trades = forecast.build_trades_with_entry_features(
        Inputs(spark, data_dir).reported_fills()
    )
    labelled = filter_fully_priced(trades).withColumn("won", is_win())
    model_dir = Outputs(spark, out_dir).path("outcome_model")
    return _backtest(
        labelled, forecast.OUTCOME, train_until, model_dir, "win_probability"
    )


def holding_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime,
) -> DataFrame:
    """Train a model to predict a new trade's holding time, and score the held-out trades.

    Holding times are expressed as ``log1p(seconds)``. Writes ``holding_time_model``, including a
    ``score`` for both the model and the baseline.
    """
    trades = forecast.build_trades_with_entry_features(
        Inputs(spark, data_dir).reported_fills()
    )
    labelled = trades.withColumn(
        "log_hold", F.log1p(seconds_between("open_time", "close_time"))
    )
    model_dir = Outputs(spark, out_dir).path("holding_time_model")
    return _backtest(
        labelled, forecast.HOLDING_TIME, train_until, model_dir, "predicted_log_hold"
    )


def _backtest(
    trades: DataFrame,
    target: forecast.ForecastTarget,
    train_until: datetime,
    model_dir: str,
    prediction_col: str,
) -> DataFrame:
    trades = materialize(trades, "labelled")
    cutoff = timestamp_literal(train_until)
    forecast.TradeModel.fit(trades.where(F.col("close_time") < cutoff), target).save(
        model_dir
    )
    model = forecast.TradeModel.load(trades.sparkSession, model_dir)
    predictions = model.predict(trades.where(F.col("open_time") >= cutoff))
    score = forecast.score(predictions, target)
    save_model_fields(trades.sparkSession, f"{model_dir}/score", score)
    log.info("Held-out %s", score)
    return predictions.select(
        *TRADE_KEY, "open_time", target.label, F.col("forecast").alias(prediction_col)
    )
