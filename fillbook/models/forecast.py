"""Forecast the win probability and holding time of a newly opened trade.

Both are linear models over the account's track record and features of the opening fill. Track
records are stored one row per account and are joined rather than collected to the driver, so each
model has only a few coefficients regardless of the number of accounts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillbook.models.stored import load_model_fields, save_model_fields
from fillbook.operators.relational import lookup_join
from fillbook.operators.timeline import Timeline
from fillbook.operators.trades import first_fill_metric, aggregate_trades
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.storage.scratch import materialize
from fillbook.storage.table import Table

# The total penalty is fixed, so regularization weakens as the training set grows.
_REGULARIZATION_STRENGTH = 2.0
_NUM_FOLDS = 5
_TRACK_RECORD_COLUMNS = ["past_trades", "past_total"]
_TRACK_RECORD_SCHEMA = "account_id BIGINT, past_trades BIGINT, past_total DOUBLE"


def build_trades_with_entry_features(
    anchored_fills: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate fills into trades, with the features available at each trade's first fill.

    The ledger converts sells at a later rate. To avoid look-ahead bias, both sides use the previous one.
    """
    known_rate = F.when(rules.is_stable(), 1.0).otherwise(F.col("prev_rate"))
    notional = F.abs(F.col("quantity") * F.col("price") * known_rate)
    features = {
        "opens_long": first_fill_metric("is_buy"),
        "opens_with_dust": first_fill_metric(notional < rules.dust_usd),
    }
    return aggregate_trades(anchored_fills, rules, **features)


@dataclass(frozen=True)
class ForecastTarget:
    """Definition of a target variable.

    Attributes:
        label: Name of the label column.
        is_chance: True for a binary label predicted as a probability, False for a non-negative value.
        prior_trades: Smoothing weight, as a number of average trades added to each account's record.
            Prevents overfitting to accounts with few trades.
    """

    label: str
    is_chance: bool
    prior_trades: float


# Outcomes are mostly noise, whereas an account's holding time can be estimated from a few trades.
OUTCOME = ForecastTarget("won", is_chance=True, prior_trades=10.0)
HOLDING_TIME = ForecastTarget("log_hold", is_chance=False, prior_trades=1.0)


@dataclass(frozen=True)
class ModelWeights:
    """Fitted parameters. Without ``coefficients``, the forecast falls back to the track record."""

    is_chance: bool
    prior_trades: float
    overall_mean: float
    intercept: float = 0.0
    coefficients: list[float] | None = None

    def track_record(self) -> Column:
        """Return the account's mean label, smoothed towards the overall mean (target encoding)."""
        prior_total = self.prior_trades * self.overall_mean
        return (F.col("past_total") + prior_total) / (
            F.col("past_trades") + self.prior_trades
        )

    def features(self) -> list[Column]:
        """Return the feature columns of the linear model."""
        is_dust = F.col("opens_with_dust")
        flags = (F.col("opens_long"), is_dust.eqNullSafe(True), is_dust.isNull())
        return [self.track_record(), *(flag.cast("double") for flag in flags)]

    def forecast(self) -> Column:
        """Return the forecast expression for trades joined to their account's track record."""
        if self.coefficients is None:
            return self.track_record()
        terms = zip(self.coefficients, self.features(), strict=True)
        raw_score = sum(
            (weight * feature for weight, feature in terms), F.lit(self.intercept)
        )
        return (
            1 / (1 + F.exp(-raw_score))
            if self.is_chance
            else F.greatest(raw_score, F.lit(0.0))
        )


@dataclass(frozen=True)
class TradeModel:
    """A fitted forecast model: its weights, plus the trade count and label sum per account."""

    weights: ModelWeights
    records: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, target: ForecastTarget) -> TradeModel:
        """Fit on materialized, labelled rows of :func:`build_trades_with_entry_features`.

        No coefficients are fitted if the input is empty or the label is constant.
        """
        train_df = train_df.withColumns(
            {
                "label": F.col(target.label).cast("double"),
                "fold": F.pmod(F.xxhash64("open_fill_id"), F.lit(_NUM_FOLDS)),
            }
        )
        record_aggs = [
            F.count("*").alias("past_trades"),
            F.sum("label").alias("past_total"),
        ]
        records = train_df.groupBy("account_id").agg(*record_aggs)
        num_trades, label_mean, label_varies = train_df.agg(
            F.count("*"), F.avg("label"), F.min("label") < F.max("label")
        ).first()
        if not num_trades:
            label_mean = 0.5 if target.is_chance else 0.0
        weights = ModelWeights(target.is_chance, target.prior_trades, label_mean)
        if not label_varies:
            return cls(weights, records)

        # Use out-of-fold track records so that a trade's label does not leak into its features.
        account_window = Window.partitionBy("account_id")
        out_of_fold_records = (
            train_df.groupBy("account_id", "fold")
            .agg(*record_aggs)
            .withColumns(
                {
                    name: F.sum(name).over(account_window) - F.col(name)
                    for name in _TRACK_RECORD_COLUMNS
                }
            )
        )
        examples = lookup_join(
            train_df, out_of_fold_records, ["account_id", "fold"], "inner"
        ).select("label", F.array(*weights.features()).alias("features"))
        estimator = (
            LogisticRegression(
                regParam=_REGULARIZATION_STRENGTH / num_trades, maxIter=30, tol=1e-5
            )
            if target.is_chance
            else LinearRegression(
                loss="huber",
                regParam=_REGULARIZATION_STRENGTH / num_trades,
                maxIter=50,
                tol=1e-5,
            )
        )
        examples = materialize(examples, "examples")
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        coefficients = model.coefficients.toArray().tolist()
        return cls(
            replace(weights, intercept=model.intercept, coefficients=coefficients),
            records,
        )

    def predict(self, trades: DataFrame) -> DataFrame:
        """Add ``forecast`` and ``baseline``, the account's unsmoothed mean label in training."""
        joined = lookup_join(trades, self.records, ["account_id"]).fillna(
            0, _TRACK_RECORD_COLUMNS
        )
        account_mean = F.try_divide("past_total", "past_trades")
        return joined.withColumns(
            {
                "forecast": self.weights.forecast(),
                "baseline": F.coalesce(account_mean, F.lit(self.weights.overall_mean)),
            }
        ).drop(*_TRACK_RECORD_COLUMNS)

    def save(self, model_dir: str) -> None:
        """Save the model as the ``records`` and ``weights`` tables in ``model_dir``."""
        spark = self.records.sparkSession
        Table(spark, f"{model_dir}/records", _TRACK_RECORD_SCHEMA).replace(self.records)
        save_model_fields(spark, f"{model_dir}/weights", self.weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TradeModel:
        """Load the latest model saved in ``model_dir``."""
        weights = ModelWeights(**load_model_fields(spark, f"{model_dir}/weights"))
        return cls(
            weights, Table(spark, f"{model_dir}/records", _TRACK_RECORD_SCHEMA).read()
        )


@dataclass(frozen=True)
class EvaluationMetrics:
    """Forecast and baseline scores on held-out trades; None where the metric is undefined."""

    metric: str
    trades: int
    forecast: float | None
    baseline: float | None


def score(predictions: DataFrame, target: ForecastTarget) -> EvaluationMetrics:
    """Compute ROC AUC for a binary target, or mean absolute error for a regression target."""
    label = F.col("label")
    prediction_cols = ("forecast", "baseline")
    labelled = predictions.withColumn(
        "label", F.col(target.label).cast("double")
    ).dropna(subset="label")
    mae_aggs = (F.avg(F.abs(label - F.col(name))) for name in prediction_cols)
    num_trades, label_varies, *errors = labelled.agg(
        F.count("*"), F.min(label) < F.max(label), *mae_aggs
    ).first()
    if not target.is_chance:
        return EvaluationMetrics("mean absolute error", num_trades, *errors)
    evaluators = (
        BinaryClassificationEvaluator(rawPredictionCol=name, numBins=0)
        for name in prediction_cols
    )
    auc_scores = (
        evaluator.evaluate(labelled) if label_varies else None
        for evaluator in evaluators
    )
    return EvaluationMetrics("area under the ROC curve", num_trades, *auc_scores)
