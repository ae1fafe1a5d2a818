"""Tests for model holdout performance, look-ahead leakage and persistence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fillbook.models.forecast import HOLDING_TIME, OUTCOME, TradeModel
from fillbook.models.segments import FEATURES, SegmentModel
from fillbook.models.stored import load_model_fields
from fillbook.plans.models import jobs
from fillbook.plans.sql import statement
from tests.builders import DAY, fill, write_inputs
from tests.comparison import assert_rows, run_sql, to_tuples
from tests.dates import DATES, bind_dates
from tests.odd_rows import generate_edge_case_inputs

TRADE_KEY = ["account_id", "coin", "trade_no"]
TRAIN_UNTIL = DATES["train_until"]
outcome_model = bind_dates(jobs.trade_outcome_model)
holding_time_model = bind_dates(jobs.holding_time_model)


@pytest.fixture(scope="module")
def trades(medium_dir) -> pd.DataFrame:
    trades_pdf = run_sql(statement("rebuild_trades"), medium_dir).to_pandas()
    hold_seconds = (trades_pdf.close_time - trades_pdf.open_time).dt.total_seconds()
    return trades_pdf.assign(log_hold=np.log1p(hold_seconds), won=trades_pdf.pnl > 1e-6)


def held_out(trades: pd.DataFrame, predictions_df, label: str) -> pd.DataFrame:
    """Join holdout trades to predictions, adding each account's training mean as ``baseline``."""
    train_pdf = trades[trades.close_time < TRAIN_UNTIL]
    holdout_pdf = trades[trades.open_time >= TRAIN_UNTIL]
    scored_pdf = holdout_pdf.merge(
        predictions_df.toArrow().to_pandas(), on=TRADE_KEY, suffixes=("", "_found")
    )
    assert len(scored_pdf) == len(holdout_pdf) == predictions_df.count() >= 500
    np.testing.assert_allclose(
        scored_pdf[f"{label}_found"].astype(float), scored_pdf[label].astype(float)
    )
    account_means = train_pdf.groupby("account_id")[label].mean()
    return scored_pdf.assign(
        baseline=scored_pdf.account_id.map(account_means).fillna(
            train_pdf[label].mean()
        )
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_outcome_model_beats_baseline(spark, medium_dir, trades, tmp_path):
    predictions_df = outcome_model(spark, medium_dir, str(tmp_path))
    labeled_pdf = trades[trades.close_time.notna() & (trades.unpriced_fills == 0)]
    scored_pdf = held_out(labeled_pdf, predictions_df, "won")
    model_auc, baseline_auc = (
        area_under_roc(scored_pdf.won, scored_pdf[c])
        for c in ("win_probability", "baseline")
    )
    assert scored_pdf.win_probability.between(0, 1).all()
    assert model_auc > baseline_auc
    metrics = load_model_fields(spark, f"{tmp_path}/outcome_model/score")
    assert (metrics["forecast"], metrics["baseline"]) == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_holding_time_model_beats_baseline(spark, medium_dir, trades, tmp_path):
    scored_pdf = held_out(
        trades, holding_time_model(spark, medium_dir, str(tmp_path)), "log_hold"
    )
    model_mae, baseline_mae = (
        (scored_pdf[name] - scored_pdf.log_hold).abs().mean()
        for name in ("predicted_log_hold", "baseline")
    )
    assert scored_pdf.predicted_log_hold.between(0, 30).all()
    assert model_mae < baseline_mae
    metrics = load_model_fields(spark, f"{tmp_path}/holding_time_model/score")
    assert (metrics["forecast"], metrics["baseline"]) == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_forecast_ignores_data_after_opening_fill(spark, tmp_path):
    tables = generate_edge_case_inputs()
    opening_fill = fill(130 * DAY, "XRP-BTC", "sell", 0.25, 1, account=99)
    later_rate_fill = fill(131 * DAY, "BTC-USDT", "buy", 2, 1, account=99)
    closing_fill = fill(140 * DAY, "XRP-USDT", "buy", 8, 1, account=99)
    forecasts = []
    for i, fills in enumerate(
        [[opening_fill], [opening_fill, later_rate_fill, closing_fill]]
    ):
        data_dir = write_inputs(
            tmp_path / str(i), **{**tables, "fills": tables["fills"] + fills}
        )
        first_trade_df = holding_time_model(spark, data_dir).where(
            "account_id = 99 AND trade_no = 1"
        )
        forecasts.append(first_trade_df.first().predicted_log_hold)
    assert forecasts[0] == pytest.approx(forecasts[1], rel=1e-4)


def test_forecasts_use_defaults_without_training_data(spark, tmp_path):
    data_dir = write_inputs(tmp_path, fills=[fill(130 * DAY, "ADA-USDT", "sell", 2, 1)])
    assert_rows(outcome_model(spark, data_dir).select("win_probability"), [(0.5,)])
    assert_rows(
        holding_time_model(spark, data_dir).select("predicted_log_hold"), [(0.0,)]
    )


@pytest.mark.parametrize("target", [OUTCOME, HOLDING_TIME])
@pytest.mark.parametrize("count", [2, 10, 10_000])
def test_fit_handles_small_and_large_training_sets(spark, target, count):
    train_df = spark.range(count, numPartitions=1).selectExpr(
        "id AS account_id",
        "id AS open_fill_id",
        "id % 2 = 0 AS opens_long",
        "false AS opens_with_dust",
        "id % 2 = 0 AS won",
        "5D - 3 * (id % 2) + id % 3 AS log_hold",
    )
    _, opens_long_coef, _, _ = TradeModel.fit(train_df, target).weights.coefficients
    assert opens_long_coef > 0


def test_segment_fit_raises_on_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr("fillbook.models.segments._MAX_STARTS", 0)
    features_df = spark.range(9).selectExpr(
        *(f"double(id) AS {name}" for name in FEATURES)
    )
    with pytest.raises(RuntimeError, match="without accounts"):
        SegmentModel.fit(features_df)


def test_segments_are_compact_and_reproduced_by_saved_model(
    spark, medium_dir, trades, tmp_path
):
    segments_df = jobs.trader_segments(spark, medium_dir, str(tmp_path))
    eligible_pdf = trades.dropna(subset="close_time").query(
        "unpriced_fills == 0 and investment >= 1"
    )
    expected_features = [
        (
            account,
            np.log(len(group)),
            group.log_hold.mean(),
            np.log(group.investment).mean(),
        )
        for account, group in eligible_pdf.groupby("account_id")
    ]
    assert_rows(segments_df.drop("segment"), expected_features)

    accounts_pdf = segments_df.toArrow().to_pandas()
    points = accounts_pdf[list(FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(accounts_pdf.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), accounts_pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.45 * (points.to_numpy() ** 2).sum()

    loaded_model = SegmentModel.load(spark, f"{tmp_path}/segment_model")
    assert_rows(
        loaded_model.assign(segments_df.drop("segment")), to_tuples(segments_df)
    )


@pytest.mark.parametrize("distinct_styles", [1, 3, 5])
def test_few_distinct_feature_vectors_get_separate_segments(spark, distinct_styles):
    features_df = spark.range(200).selectExpr(
        f"double(least(id, {distinct_styles - 1})) AS log_trades",
        "0.1D AS log_hold",
        "3D AS log_investment",
    )
    assigned_df = (
        SegmentModel.fit(features_df)
        .assign(features_df)
        .select("log_trades", "segment")
        .distinct()
    )
    assert_rows(
        assigned_df, [(float(segment), segment) for segment in range(distinct_styles)]
    )
