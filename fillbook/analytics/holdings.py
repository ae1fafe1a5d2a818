"""Account holdings and deployed capital: current, historical and peak values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.numbers import total
from fillbook.functions.times import utc_date, utc_midnight, utc_month
from fillbook.operators.marks import MarkIndex
from fillbook.operators.positions import POSITION_KEY
from fillbook.operators.relational import spread, repartitioned_lookup
from fillbook.operators.timeline import Timeline, earlier_sum, following, running_sum
from fillbook.operators.trades import TRADE_KEY, open_trades, with_current_mark
from fillbook.rules import DEFAULT_RULES, EPSILON, Rules
from fillbook.storage.scratch import materialize


def holdings_breakdown(
    balances: DataFrame,
    quotes: DataFrame,
    trades: DataFrame,
    marks: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split account value into stablecoins, intermediaries, open trades, dust and untracked coins."""
    open_positions = open_trades(trades).select(
        *POSITION_KEY, F.lit(True).alias("in_trade")
    )
    is_stable = rules.is_stable("coin")
    value = F.col("value")
    category = (
        F.when(is_stable, "stable")
        .when(F.col("is_quote"), "mediary")
        .when(F.col("in_trade"), "open_trade")
        .when(F.abs(value) < rules.dust_usd, "dust")
        .otherwise("untracked")
    )
    categories = ("stable", "mediary", "open_trade", "dust", "untracked")
    return (
        with_current_mark(balances, marks)
        .join(quotes.withColumn("is_quote", F.lit(True)), list(POSITION_KEY), "left")
        .join(open_positions, list(POSITION_KEY), "left")
        .withColumn(
            "value",
            F.col("balance") * F.when(is_stable, 1.0).otherwise(F.col("mark_usd")),
        )
        .groupBy("account_id")
        .agg(
            *(
                total(value, category == name).alias(f"{name}_usd")
                for name in categories
            ),
            total(value).alias("total_usd"),
            F.count_if(value.isNull() & (F.col("balance") != 0)).alias(
                "unmarked_currencies"
            ),
        )
    )


def daily_portfolio_value(
    fills: DataFrame,
    balances: DataFrame,
    quotes: DataFrame,
    marks: MarkIndex,
    start: date,
    end: date,
) -> DataFrame:
    """Compute the end-of-day value of each account's reported coins from ``start`` to ``end``.

    ``end`` is exclusive. Fills are first aggregated by day, with out-of-range dates clamped to the
    period bounds, leaving at most one row per position and day. These rows are repartitioned by
    account before the gaps are forward-filled, so each account is aggregated within one task.
    """
    clamped_day = F.least(F.greatest(utc_date("created_at"), F.lit(start)), F.lit(end))
    desc_window = Window.partitionBy(*POSITION_KEY).orderBy(F.desc("day"))
    traded_later = F.sum("traded").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    holding = F.coalesce("balance", F.lit(0.0)) - F.coalesce(traded_later, F.lit(0.0))
    next_change_date = F.coalesce(F.lag("day").over(desc_window), F.lit(end))
    holding_periods = materialize(
        fills.groupBy(*POSITION_KEY, clamped_day.alias("day"))
        .agg(total("quantity").alias("traded"))
        .join(quotes, list(POSITION_KEY), "left_anti")
        .join(balances, list(POSITION_KEY), "left")
        .withColumns(
            {"holding": holding, "days_held": F.date_diff(next_change_date, "day")}
        )
        .where(F.col("days_held") > 0)
        .select(*POSITION_KEY, "day", "days_held", "holding"),
        "spells",
    )
    closing_marks = materialize(
        _get_closing_marks(holding_periods, marks, end), "closing-marks"
    )
    estimated_rows = (
        holding_periods.agg(F.approx_count_distinct("account_id")).first()[0]
        * (end - start).days
    )
    daily_holdings = _explode_holding_days(
        spread(holding_periods, ["account_id"], estimated_rows)
    )
    is_held = F.abs("holding") > EPSILON
    return (
        repartitioned_lookup(
            daily_holdings,
            closing_marks,
            ["coin", "value_date"],
            "left",
            ["account_id"],
            estimated_rows,
        )
        .groupBy("account_id", "value_date")
        .agg(
            F.count_if(is_held).alias("coins_held"),
            F.count_if(is_held & F.col("mark_usd").isNull()).alias("unmarked_coins"),
            total(F.col("holding") * F.col("mark_usd"), is_held).alias("value_usd"),
        )
    )


def _explode_holding_days(holding_periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``value_date``, for ``days_held`` days from ``day``."""
    exploded = holding_periods.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.col("days_held") - 1))
    )
    return exploded.withColumn("value_date", F.date_add("day", F.col("days_on")))


def _get_closing_marks(
    holding_periods: DataFrame, marks: MarkIndex, end: date
) -> DataFrame:
    """Return each coin's non-null daily closing marks, starting from its first holding period."""
    first_days = holding_periods.groupBy("coin").agg(F.min("day").alias("day"))
    coin_days = _explode_holding_days(
        first_days.withColumn("days_held", F.date_diff(F.lit(end), "day"))
    )
    close_time = utc_midnight(F.date_add("value_date", 1))
    daily_marks = marks.as_of(coin_days, "coin", close_time, mark_usd="mark_usd")
    return daily_marks.where(F.col("mark_usd").isNotNull()).select(
        "coin", "value_date", "mark_usd"
    )


def month_end_open_trades(
    trade_fills: DataFrame, marks: MarkIndex, start: date, end: date
) -> DataFrame:
    """Return the trades open at each month boundary in ``(start, end]``, valued as of that time.

    ``trade_fills`` are fills assigned to their trades. Each fill is bucketed into the next monthly
    statement, so each window partition has at most one row per statement.
    """
    first_statement = F.add_months(F.trunc(F.lit(start), "month"), 1)
    upper_bound = F.add_months(F.trunc(F.lit(end), "month"), 1)
    statement_date = F.least(
        F.greatest(F.add_months(utc_month("created_at"), 1), first_statement),
        upper_bound,
    )
    cumulative_window = Window.partitionBy(*TRADE_KEY).orderBy("statement")
    monthly_trades = (
        trade_fills.groupBy(*TRADE_KEY, "balance", statement_date.alias("statement"))
        .agg(
            F.count("*").alias("fills"),
            total("cash_usd").alias("cash"),
            total("quantity").alias("traded"),
            F.bool_or("closes_trade").alias("is_closed"),
        )
        .withColumn("fill_count", F.sum("fills").over(cumulative_window))
        .withColumn("net_cash", F.sum("cash").over(cumulative_window))
    )
    # Only a position's last trade in a given month can still be open.
    trade_cols = ("trade_no", "fill_count", "net_cash")
    monthly_positions = monthly_trades.groupBy(
        *POSITION_KEY, "balance", "statement"
    ).agg(
        F.sum("traded").alias("traded"),
        *(
            F.max(F.when(~F.col("is_closed"), F.col(name))).alias(name)
            for name in trade_cols
        ),
    )
    desc_window = Window.partitionBy(*POSITION_KEY).orderBy(F.desc("statement"))
    traded_later = F.sum("traded").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_until = F.add_months(
        F.coalesce(F.lag("statement").over(desc_window), upper_bound), -1
    )
    statements = (
        monthly_positions.withColumn(
            "holding", F.col("balance") - F.coalesce(traded_later, F.lit(0.0))
        )
        .withColumn("until", valid_until)
        .where(F.col("trade_no").isNotNull() & (F.col("statement") < upper_bound))
        .withColumn(
            "day",
            F.explode(F.sequence("statement", "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .select(
            utc_midnight("day").alias("statement_at"),
            *POSITION_KEY,
            *trade_cols,
            "holding",
        )
    )
    valued_trades = marks.as_of(statements, "coin", "statement_at", mark_usd="mark_usd")
    return valued_trades.withColumn(
        "pnl", F.col("net_cash") + F.col("holding") * F.col("mark_usd")
    )


def peak_capital(trade_fills: Timeline) -> DataFrame:
    """Compute each account's peak deployed capital and peak number of concurrent open trades.

    A fill only changes the outlay of its own trade, so the account's total after each fill is the
    running sum of those deltas.
    """
    zero = F.lit(0.0)
    closes_trade = F.col("closes_trade")
    outlay_before = F.greatest(zero, -F.col("cash_before"))
    cash_after = F.col("cash_before") + F.coalesce("cash_usd", zero)
    outlay_after = F.when(closes_trade, zero).otherwise(F.greatest(zero, -cash_after))
    open_count_delta = F.col("opens_trade").cast("int") - closes_trade.cast("int")
    return (
        trade_fills.scan(
            "coin",
            "trade_no",
            cash_before=earlier_sum("cash_usd"),
            next_fill=following("fill_id"),
        )
        .scan(
            outlay=running_sum(outlay_after - outlay_before),
            running=running_sum(open_count_delta),
        )
        .rows.groupBy("account_id")
        .agg(
            F.max("outlay").alias("peak_outlay"),
            F.max("running").alias("peak_trades"),
            total(outlay_after, F.col("next_fill").isNull()).alias("final_outlay"),
            F.sum(open_count_delta).alias("final_trades"),
        )
    )
