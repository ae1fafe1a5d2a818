"""Emit a notice for each round trip as soon as its closing fill arrives.

The ledger uses look-ahead: it anchors positions to the current balance and prices sales at later
rates. Notices are immutable, so they use only the data received so far. Holdings start at zero,
fills are processed in arrival order, and both buys and sells convert at the last received rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillbook.functions.numbers import total
from fillbook.operators.positions import POSITION_KEY
from fillbook.operators.pricing import with_cash, with_rates
from fillbook.operators.timeline import Timeline, earlier_sum, running_sum
from fillbook.operators.trades import leaves_dust
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources.fills import TRADING_COLUMNS, normalize_fills
from fillbook.storage.scratch import materialize
from fillbook.storage.table import Table
from fillbook.streaming.batches import run_batches
from fillbook.streaming.totals import deduplicate_across_batches

_ARRIVAL_ORDER = ("landed_at", "created_at", "fill_id")

_NOTICE_SCHEMA = (
    "close_fill_id BIGINT, account_id BIGINT, coin STRING, open_fill_id BIGINT,"
    " close_time TIMESTAMP, fill_count BIGINT, unpriced_fills BIGINT, pnl DOUBLE"
)
# State kept between batches per account and coin: holding, last rate, and the open round trip.
_STATE_SCHEMA = (
    "account_id BIGINT, coin STRING, holding DOUBLE, last_rate DOUBLE, open_fill_id BIGINT,"
    " fill_count BIGINT, unpriced_fills BIGINT, pnl DOUBLE"
)


def notice_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the append-only table with one row per closed round trip."""
    return Table(spark, f"{job_dir}/notices", _NOTICE_SCHEMA)


def emit_trade_notices(
    feed: DataFrame,
    job_dir: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append a notice for every round trip that a batch closes. Batches must be in arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        valid_fills = normalize_fills(batch_df).where(F.col("quantity").isNotNull())
        fills = deduplicate_across_batches(
            valid_fills.select(*TRADING_COLUMNS, "landed_at"), job_dir, batch_id
        )
        state_table = Table(spark, f"{job_dir}/carried", _STATE_SCHEMA, POSITION_KEY)
        accounts = fills.select("account_id").distinct()
        previous_state = state_table.read(before=batch_id).join(
            accounts, "account_id", "left_semi"
        )

        round_trips = materialize(
            _aggregate_round_trips(fills, previous_state, rules), "trips"
        )
        closed_trips = round_trips.where(F.col("close_fill_id").isNotNull())
        notice_table(spark, job_dir).append(closed_trips, batch_id)
        state_table.upsert(_build_next_state(round_trips), version=batch_id)

    return run_batches(feed, process_batch, job_dir, interval)


def _aggregate_round_trips(
    fills: DataFrame, previous_state: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate a batch into round trips, resuming each position from ``previous_state``.

    The state is added as a synthetic opening row with the holding as its quantity and the last
    rate as its price. Its timestamps are null, so it sorts before the position's fills.
    """
    opening_rows = previous_state.withColumnsRenamed(
        {"holding": "quantity", "last_rate": "price", "open_fill_id": "fill_id"}
    ).withColumn("quote", F.lit(rules.rate_quote))
    combined_df = fills.unionByName(opening_rows, allowMissingColumns=True)
    fills_with_rates = with_rates(
        Timeline.of(combined_df, ["account_id"], _ARRIVAL_ORDER, measure_on=fills),
        rules,
    )
    last_known_rate = F.when(rules.is_stable(), 1.0).otherwise(F.col("prev_rate"))

    is_fill = F.col("landed_at").isNotNull()
    is_closing = F.col("closes")
    arrival_order = F.struct(*_ARRIVAL_ORDER)
    has_id = F.col("fill_id").isNotNull()
    unpriced_flag = F.col("price_usd").isNull().cast("int")
    return (
        with_cash(fills_with_rates.with_columns(rate=last_known_rate))
        .scan("coin", holding=running_sum("quantity"))
        .with_columns(closes=is_fill & leaves_dust(rules.dust_usd))
        .scan("coin", trip=earlier_sum(is_closing.cast("int")))
        .rows.groupBy(*POSITION_KEY, "trip")
        .agg(
            F.min_by("fill_id", F.when(has_id, arrival_order)).alias("open_fill_id"),
            F.max(F.when(is_closing, F.col("fill_id"))).alias("close_fill_id"),
            F.max(F.when(is_closing, F.col("created_at"))).alias("close_time"),
            F.sum(F.coalesce("fill_count", F.lit(1))).alias("fill_count"),
            F.sum(F.coalesce("unpriced_fills", unpriced_flag)).alias("unpriced_fills"),
            total(F.when(is_fill, F.col("cash_usd")).otherwise(F.col("pnl"))).alias(
                "pnl"
            ),
            F.max_by("holding", arrival_order).alias("holding"),
            F.max_by("price", F.when(rules.gives_rate(), arrival_order)).alias(
                "last_rate"
            ),
        )
    )


def _build_next_state(round_trips: DataFrame) -> DataFrame:
    is_open = F.col("close_fill_id").isNull()
    trip_index = F.col("trip")
    open_trip_columns = ("open_fill_id", "fill_count", "unpriced_fills", "pnl")
    return (
        round_trips.groupBy(*POSITION_KEY)
        .agg(
            F.max_by("holding", trip_index).alias("holding"),
            F.max_by(
                "last_rate", F.when(F.col("last_rate").isNotNull(), trip_index)
            ).alias("last_rate"),
            *(
                F.max(F.when(is_open, F.col(name))).alias(name)
                for name in open_trip_columns
            ),
        )
        .fillna(0, list(open_trip_columns[1:]))
    )
