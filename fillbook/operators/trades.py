"""Group fills into round-trip trades, compute trade metrics and mark trades to market.

A trade is a sequence of one account's fills in one coin. It closes on the fill that leaves a
holding worth less than the dust threshold, and the next fill in that coin opens a new trade.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillbook.functions.columns import column
from fillbook.functions.numbers import total
from fillbook.functions.times import seconds_between, utc_month
from fillbook.operators.currencies import drop_quote_coins
from fillbook.operators.positions import (
    POSITION_KEY,
    anchor_positions,
    mask_where_unknown,
)
from fillbook.operators.pricing import price_fills
from fillbook.operators.relational import lookup_join
from fillbook.operators.slices import SLICE
from fillbook.operators.timeline import (
    Timeline,
    earlier_sum,
    following,
    position,
    previous,
    running_sum,
)
from fillbook.rules import DEFAULT_RULES, MIN_INVESTMENT_USD, Rules
from fillbook.storage.scratch import materialize

TRADE_KEY = (*POSITION_KEY, "trade_no")
TRADE_COLUMNS = (
    *TRADE_KEY,
    "open_fill_id",
    "open_time",
    "close_time",
    "investment",
    "pnl",
    "unpriced_fills",
)

# Minimum duration per fill, so the time-weighted mean is defined for zero-duration trades.
MIN_HELD_SECONDS = 0.001

# Per-month trade state needed to resume aggregation incrementally after that month.
MONTHLY_METRICS_SCHEMA = (
    "month DATE, open_fill_id BIGINT, open_time TIMESTAMP, net_cash DOUBLE, unpriced_fills BIGINT,"
    " seconds DOUBLE, priced_seconds DOUBLE, dollar_seconds DOUBLE, ends_at TIMESTAMP,"
    " ends_priced BOOLEAN"
)


def leaves_dust(dust_usd: float) -> Column:
    """Whether a fill leaves a holding worth strictly less than ``dust_usd``; false if unknown."""
    return F.coalesce(
        F.abs(F.col("holding") * F.col("price_usd")) < dust_usd, F.lit(False)
    )


def number_trades(fills: Timeline, rules: Rules = DEFAULT_RULES) -> Timeline:
    """Add ``closes_trade``, ``opens_trade`` and ``trade_no`` to priced and anchored fills."""
    is_close = F.col("closes_trade")
    return (
        fills.with_columns(closes_trade=leaves_dust(rules.dust_usd))
        .scan(
            "coin",
            closed_before=earlier_sum(is_close.cast("int")),
            after_close=previous(is_close),
        )
        .with_columns(
            trade_no=F.col("closed_before") + 1,
            opens_trade=F.coalesce("after_close", F.lit(True)),
        )
        .drop("closed_before", "after_close")
    )


def with_running_trade_state(fills: Timeline, *partition_cols: str) -> Timeline:
    """Add the running state of the trade after each fill.

    ``trade_cash`` and ``trade_quantity`` are running sums, null where the fill's own value is null.
    ``held_seconds`` is the duration of that state. ``partition_cols`` further partition each trade,
    and the state is computed independently within each partition.
    """
    seconds_to_next_fill = seconds_between("created_at", "next_fill_at")
    return fills.scan(
        "coin",
        "trade_no",
        *partition_cols,
        trade_cash=running_sum("cash_usd"),
        trade_quantity=running_sum("quantity"),
        next_fill_at=following("created_at"),
    ).with_columns(
        trade_cash=mask_where_unknown("cash_usd", "trade_cash"),
        trade_quantity=mask_where_unknown("quantity", "trade_quantity"),
        held_seconds=F.greatest(seconds_to_next_fill, F.lit(MIN_HELD_SECONDS)),
    )


def price_and_anchor(
    fills: Timeline,
    balances: DataFrame,
    quotes: DataFrame | None,
    rules: Rules = DEFAULT_RULES,
) -> Timeline:
    """Add each fill's USD price, cash flow and resulting holding, as needed for trade aggregation.

    Coins listed in ``quotes`` are dropped after pricing, because their fills provide conversion
    rates. Pass None to keep all coins.
    """
    priced_fills = price_fills(fills, rules)
    reported_fills = (
        priced_fills if quotes is None else drop_quote_coins(priced_fills, quotes)
    )
    return anchor_positions(reported_fills, balances)


class TradeMetric(NamedTuple):
    """A per-trade metric: an aggregate over fills and a function that merges partial aggregates."""

    of_fills: Column
    of_parts: Callable[[str], Column]


def sum_metric(amount: Column | str) -> TradeMetric:
    """Build a metric that sums the non-null amounts, defaulting to 0."""
    return TradeMetric(total(amount), F.sum)


def counted(condition: Column | str) -> TradeMetric:
    """Build a metric that counts the fills matching ``condition``."""
    return TradeMetric(F.count_if(condition), F.sum)


def lowest(value: Column | str) -> TradeMetric:
    """Build a metric for the minimum value across a trade's fills."""
    return TradeMetric(F.min(value), F.min)


def max_metric(value: Column | str) -> TradeMetric:
    """Build a metric for the maximum value across a trade's fills."""
    return TradeMetric(F.max(value), F.max)


def first_fill_metric(value: Column | str) -> TradeMetric:
    """Build a metric for the value on a trade's first fill."""
    first_value = F.max(F.when(F.col("opens_trade"), column(value)))
    return TradeMetric(first_value, lambda name: F.min_by(name, SLICE))


def aggregate_trades(
    anchored_fills: Timeline, rules: Rules = DEFAULT_RULES, **extra: TradeMetric
) -> DataFrame:
    """Aggregate priced and anchored fills to one row per trade, with any ``extra`` metrics.

    ``investment`` is the time-weighted average of the cash invested. An unpriced fill contributes
    its duration to that average but no cash. ``net_cash`` is the PnL of a closed trade; an open
    trade also needs its ``balance`` valued, see :func:`mark_to_market`.
    """
    return _finalize_trades(_cut(anchored_fills, rules, {**_base_metrics(), **extra}))


def aggregate_trade_months(
    anchored_fills: Timeline, rules: Rules = DEFAULT_RULES, **extra: TradeMetric
) -> DataFrame:
    """Aggregate fills by trade and UTC ``month``, as input to :func:`merge_trade_months`."""
    fills_with_month = anchored_fills.with_columns(month=utc_month("created_at"))
    return _cut(fills_with_month, rules, {**_base_metrics(), **extra}, "month")


def merge_trade_months(trade_months: DataFrame) -> DataFrame:
    """Merge monthly partial aggregates into the trades that :func:`aggregate_trades` returns.

    The ``months`` column holds a :data:`MONTHLY_METRICS_SCHEMA` struct for each input month that
    ended with the trade still open. Later runs can use these instead of those months' fills.
    """
    month_struct = F.struct(
        *(field.split()[0] for field in MONTHLY_METRICS_SCHEMA.split(","))
    )
    months_metric = TradeMetric(
        F.when(is_open(), month_struct), lambda name: F.sort_array(F.collect_list(name))
    )
    partials = trade_months.withColumns(
        {SLICE: F.col("month"), "months": months_metric.of_fills}
    )
    return _finalize_trades(
        _merge_partial_trades(
            partials, {**_base_metrics(), "months": months_metric}, TRADE_KEY
        )
    )


def _base_metrics() -> dict[str, TradeMetric]:
    held_seconds = F.col("held_seconds")
    is_priced = F.col("cash_usd").isNotNull()
    last_is_priced = F.bool_or(is_priced & F.col("next_fill_at").isNull())
    return {
        "open_fill_id": first_fill_metric("fill_id"),
        "open_time": lowest("created_at"),
        "close_time": max_metric(F.when(F.col("closes_trade"), F.col("created_at"))),
        "seconds": sum_metric(held_seconds),
        "priced_seconds": sum_metric(F.when(is_priced, held_seconds)),
        "dollar_seconds": sum_metric(-F.col("trade_cash") * held_seconds),
        "ends_at": max_metric("created_at"),
        "ends_priced": TradeMetric(last_is_priced, lambda name: F.max_by(name, SLICE)),
        "net_cash": sum_metric("cash_usd"),
        "unpriced_fills": counted(~is_priced),
        "balance": max_metric("balance"),
    }


def _cut(
    anchored_fills: Timeline,
    rules: Rules,
    metrics: dict[str, TradeMetric],
    *partition_cols: str,
) -> DataFrame:
    def aggregate_fills(fills: Timeline) -> DataFrame:
        fills_with_state = with_running_trade_state(
            number_trades(fills, rules), *partition_cols
        )
        by_trade = fills_with_state.rows.groupBy(
            *fills.group, "coin", "trade_no", *partition_cols
        )
        return by_trade.agg(
            *(metric.of_fills.alias(name) for name, metric in metrics.items())
        )

    unsliced, sliced = anchored_fills.split()
    if sliced is None:
        return aggregate_fills(unsliced)
    partials = _renumber_trades(materialize(aggregate_fills(sliced), "trade-parts"))
    return aggregate_fills(unsliced).unionByName(
        _merge_partial_trades(partials, metrics, (*TRADE_KEY, *partition_cols))
    )


def _finalize_trades(trades: DataFrame) -> DataFrame:
    with_investment = trades.withColumn(
        "investment", F.col("dollar_seconds") / F.col("seconds")
    )
    return with_investment.drop(
        "seconds", "priced_seconds", "dollar_seconds", "ends_at", "ends_priced"
    )


def _sum_preceding_slices(col_name: str, keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(col_name).over(window), F.lit(0))


def _renumber_trades(partials: DataFrame) -> DataFrame:
    """Offset each slice's trade numbers by the number of trades closed in preceding slices."""
    slice_keys = [*POSITION_KEY, SLICE]
    offsets = (
        partials.groupBy(*slice_keys)
        .agg(F.count("close_time").alias("closes"))
        .select(
            *slice_keys,
            _sum_preceding_slices("closes", POSITION_KEY).alias("_closed_before"),
        )
    )
    with_offsets = lookup_join(partials, offsets, slice_keys, "inner")
    return with_offsets.withColumn(
        "trade_no", F.col("trade_no") + F.col("_closed_before")
    )


def _merge_partial_trades(
    partials: DataFrame, metrics: dict[str, TradeMetric], keys: Sequence[str]
) -> DataFrame:
    """Merge a trade's consecutive, independently computed partial aggregates.

    At each boundary, the last fill's duration is extended to the first fill of the next partial,
    and the cash invested before the boundary is carried forward.
    """
    next_open_time = F.lead("open_time").over(Window.partitionBy(*keys).orderBy(SLICE))
    gap = F.greatest(
        seconds_between("ends_at", next_open_time) - MIN_HELD_SECONDS, F.lit(0.0)
    )
    priced_gap = F.when(F.col("ends_priced"), F.col("_gap")).otherwise(0.0)
    priced_seconds = F.col("priced_seconds") + priced_gap
    adjustment = F.col("net_cash") * priced_gap + F.col("_cash_before") * priced_seconds
    adjusted_columns = {
        "seconds": F.col("seconds") + F.col("_gap"),
        "priced_seconds": priced_seconds,
        "dollar_seconds": F.col("dollar_seconds") - adjustment,
    }
    return (
        partials.withColumns(
            {"_gap": gap, "_cash_before": _sum_preceding_slices("net_cash", keys)}
        )
        .withColumns(adjusted_columns)
        .groupBy(*keys)
        .agg(*(metric.of_parts(name).alias(name) for name, metric in metrics.items()))
    )


def is_open() -> Column:
    """Whether a trade is still open."""
    return F.col("close_time").isNull()


def with_current_mark(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the coin's ``mark_usd``. Marks come from one price response, so they can be broadcast."""
    return df.join(F.broadcast(marks.select("coin", "mark_usd")), "coin", "left")


def mark_to_market(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``mark_usd``, ``value_usd`` and ``pnl``.

    An open trade is credited with the account's full balance of the coin at the current mark. Its
    ``pnl`` is null if the coin has no mark.
    """
    market_value = F.col("balance") * F.col("mark_usd")
    net_cash = F.col("net_cash")
    return with_current_mark(trades, marks).withColumns(
        {
            "value_usd": F.when(is_open(), market_value),
            "pnl": F.when(is_open(), net_cash + market_value).otherwise(net_cash),
        }
    )


def open_trades(trades: DataFrame) -> DataFrame:
    """Return the open trades, at most one per account and coin."""
    return trades.where(is_open())


def closed_trades(trades: DataFrame) -> DataFrame:
    """Return the closed trades with their realised ``pnl``, which does not require marks."""
    return trades.where(~is_open()).withColumn("pnl", F.col("net_cash"))


def filter_fully_priced(trades: DataFrame) -> DataFrame:
    """Return the closed trades in which every fill has a USD value, so the PnL is complete."""
    return closed_trades(trades).where(F.col("unpriced_fills") == 0)


def filter_comparable_trades(trades: DataFrame) -> DataFrame:
    """Return the fully priced trades with enough invested capital for a meaningful return."""
    return filter_fully_priced(trades).where(F.col("investment") >= MIN_INVESTMENT_USD)


def trade_timeline(trades: DataFrame, tie_break: str = "trade_no") -> Timeline:
    """Return each account's trades in ledger order: close time (open trades last), then open time.

    Remaining ties are broken by coin and then by ``tie_break``.
    """
    order_cols = ["is_open", "close_time", "open_time", "coin", tie_break]
    return Timeline.of(
        trades.withColumn("is_open", is_open()), ["account_id"], order_cols
    )


def number_oldest_first(trades: DataFrame) -> DataFrame:
    """Add ``row_no``, each trade's row number within its account in ledger order."""
    return trade_timeline(trades).scan(row_no=position()).rows.drop("is_open")


def number_newest_first(trades: DataFrame) -> DataFrame:
    """Add ``row_no`` in report order: open trades first, then by close time descending."""
    timeline = trade_timeline(trades, tie_break="open_fill_id")
    return timeline.scan(row_no=position(from_end=True)).rows.drop("is_open")
