"""Mark a fixed set of open trades to market on every price update, and alert on large losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.functions.times import shift_micros
from fillbook.operators.marks import MarkIndex
from fillbook.operators.positions import POSITION_KEY
from fillbook.operators.timeline import Timeline
from fillbook.operators.trades import aggregate_trades, max_metric, open_trades
from fillbook.rules import DEFAULT_RULES, MIN_INVESTMENT_USD, Rules
from fillbook.sources.prices import mark_history
from fillbook.storage.scratch import materialize
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches

_WATCHED_SCHEMA = (
    "account_id BIGINT, coin STRING, net_cash DOUBLE, balance DOUBLE, investment DOUBLE,"
    " last_fill_at TIMESTAMP"
)
_VALUATION_SCHEMA = (
    "account_id BIGINT, coin STRING, valuations BIGINT, marked_at TIMESTAMP, pnl DOUBLE,"
    " lowest_pnl DOUBLE, alert_at TIMESTAMP"
)
_ALERT_SCHEMA = "account_id BIGINT, coin STRING, alert_at TIMESTAMP"


def valuation_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table with each open trade's latest PnL, lowest PnL and alert time."""
    return Table(spark, f"{job_dir}/valuations", _VALUATION_SCHEMA)


def alert_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the append-only table with one row per trade that has breached the loss threshold."""
    return Table(spark, f"{job_dir}/alerts", _ALERT_SCHEMA)


def select_open_trades(
    anchored_fills: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate anchored fills into open trades with the schema :func:`revalue_trades` expects."""
    return open_trades(
        aggregate_trades(anchored_fills, rules, last_fill_at=max_metric("created_at"))
    )


def revalue_trades(
    polls: DataFrame,
    trades: DataFrame,
    job_dir: str,
    interval: str | None = None,
    loss_threshold: float = 0.1,
) -> StreamingQuery:
    """Revalue ``trades`` at every mark from their last fill onward. Batches must be in time order.

    An alert fires at the first mark where a trade's loss, as a fraction of its investment, exceeds
    ``loss_threshold``. The trades are persisted on the first run, and restarts reuse that set.
    """
    trades_table = Table(polls.sparkSession, f"{job_dir}/trades", _WATCHED_SCHEMA)
    if trades_table.version() is None:
        trades_table.replace(trades)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        valuations = valuation_table(spark, job_dir)
        marks = MarkIndex.of(mark_history(batch_df))
        previous_state = trades_table.read().join(
            valuations.read(before=batch_id), list(POSITION_KEY), "left"
        )
        revalued_trades = materialize(_apply_marks(previous_state, marks), "valued")
        alerts = alert_table(spark, job_dir).append(
            _new_alerts(revalued_trades, marks, loss_threshold), batch_id
        )
        alert_times = alerts.withColumnRenamed("alert_at", "raised_at")
        updated_state = revalued_trades.join(alert_times, list(POSITION_KEY), "left")
        alert_at = F.coalesce("alert_at", "raised_at")
        valuations.replace(updated_state.withColumn("alert_at", alert_at), batch_id)

    return run_batches(polls, process_batch, job_dir, interval)


def _value_at(mark_column: str) -> Column:
    return F.col("net_cash") + F.col("balance") * F.col(mark_column)


def _lowest_value() -> Column:
    """Return the minimum PnL over a range of marks.

    PnL is linear in the mark price, so only the lowest and highest marks need to be evaluated.
    """
    return F.least(_value_at("low_usd"), _value_at("high_usd"))


def _apply_marks(trades: DataFrame, marks: MarkIndex) -> DataFrame:
    """Update each trade's valuation from a batch of marks, without joining it to every mark."""
    start_ts = F.greatest("last_fill_at", shift_micros("marked_at", 1))
    unbounded_end = F.lit(None).cast("timestamp")
    ranges = marks.with_range(
        trades, start_ts, unbounded_end, last_at="marked_at", last_usd="mark_usd"
    )
    has_new_marks = F.col("mark_count") > 0
    return marks.extremes(ranges).withColumns(
        {
            "valuations": F.coalesce("valuations", F.lit(0)) + F.col("mark_count"),
            "marked_at": F.when(has_new_marks, F.col("last_at")).otherwise(
                F.col("marked_at")
            ),
            "pnl": F.when(has_new_marks, _value_at("last_usd")).otherwise(F.col("pnl")),
            "lowest_pnl": F.least("lowest_pnl", _lowest_value()),
        }
    )


def _new_alerts(
    revalued_trades: DataFrame, marks: MarkIndex, loss_threshold: float
) -> DataFrame:
    investment = F.col("investment")
    breaches_threshold = (investment >= MIN_INVESTMENT_USD) & (
        _lowest_value() < -loss_threshold * investment
    )
    breached_trades = revalued_trades.where(
        F.col("alert_at").isNull() & breaches_threshold
    ).select(
        *POSITION_KEY, "net_cash", "balance", "investment", "marks_before", "mark_count"
    )
    first_breaches = marks.first_mark(breached_trades, POSITION_KEY, breaches_threshold)
    return first_breaches.withColumnRenamed("reached_at", "alert_at")
