"""A persistent trade ledger, stored together with its source fills."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.operators import refresh as steps
from fillbook.operators.currencies import get_quote_currencies
from fillbook.operators.timeline import Timeline
from fillbook.operators.trades import (
    MONTHLY_METRICS_SCHEMA,
    TRADE_COLUMNS,
    aggregate_trade_months,
    aggregate_trades,
    is_open,
    merge_trade_months,
    mark_to_market,
    price_and_anchor,
)
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources.fills import TRADING_SCHEMA, normalize_fills, fill_timeline
from fillbook.storage.fill_table import FillTable
from fillbook.storage.scratch import materialize, scratch_scope
from fillbook.storage.table import Table

log = logging.getLogger(__name__)

# An incremental refresh uses ``net_cash`` and ``balance`` to revalue open trades and detect
# transfers, and ``months`` to extend a trade without re-reading its earlier fills.
LEDGER_SCHEMA = (
    "account_id BIGINT, coin STRING, trade_no BIGINT, open_fill_id BIGINT, open_time TIMESTAMP,"
    " close_time TIMESTAMP, investment DOUBLE, pnl DOUBLE, unpriced_fills BIGINT,"
    f" net_cash DOUBLE, balance DOUBLE, months ARRAY<STRUCT<{MONTHLY_METRICS_SCHEMA}>>"
)
LEDGER_KEY = ("account_id", "open_fill_id")


def build_trades(
    fills: DataFrame, balances: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build trades for each account's reported coins from normalized fills and current balances.

    ``fills`` is read more than once, so it should be a scan rather than an expensive plan.
    Pass the result to :func:`fillbook.operators.trades.mark_to_market` to value open trades.
    """
    return aggregate_trades(_build_anchored_timeline(fills, balances, rules), rules)


class Ledger:
    """A versioned ledger stored in ``folder`` as the ``trades``, ``fills`` and ``activity`` tables.

    Each run writes the same version of all three tables and commits by publishing ``trades`` last.
    If a run fails before then, the next one reuses its version number and starts over. Fills are
    keyed by account and fill ID and are immutable once stored, so runs are idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.trades = Table(spark, f"{folder}/trades", LEDGER_SCHEMA, LEDGER_KEY)
        self.fills = FillTable(spark, f"{folder}/fills", TRADING_SCHEMA)
        self.activity = Table(
            spark,
            f"{folder}/activity",
            steps.ACTIVITY_SCHEMA,
            tidy=steps.combine_activity,
        )
        self.rules = rules

    def refresh(self, batch: DataFrame, balances: DataFrame, marks: DataFrame) -> int:
        """Ingest a batch of feed or downloaded fills and apply the current balances and marks.

        Only affected trades are recomputed. Returns the number of new fills.
        """
        version = self.trades.next_version()
        if version == 0:
            return self.rebuild(batch, balances, marks)
        with scratch_scope():
            new_fills, new_fill_count = self._store(batch, version)
            self._upsert(new_fills, balances, marks, version)
        return new_fill_count

    def rebuild(self, batch: DataFrame, balances: DataFrame, marks: DataFrame) -> int:
        """Like :meth:`refresh`, but recompute all trades from the full fill history."""
        version = self.trades.next_version()
        with scratch_scope():
            _, new_fill_count = self._store(batch, version)
            timeline = _build_anchored_timeline(
                self.fills.read(before=version + 1), balances, self.rules
            )
            trades = merge_trade_months(aggregate_trade_months(timeline, self.rules))
            self.trades.replace(mark_to_market(trades, marks), version)
        return new_fill_count

    def read(self) -> DataFrame:
        """Return the current trades without the internal columns used for incremental refresh."""
        return self.trades.read().select(*TRADE_COLUMNS)

    def since_last_refresh(self) -> DataFrame:
        """Return the current trades with their state in the previous version.

        ``prior_state`` is 'open', 'closed' or 'absent'.
        """
        state = F.when(is_open(), "open").otherwise("closed").alias("prior_state")
        prior = self.trades.read(before=self.trades.version()).select(
            *LEDGER_KEY, state
        )
        return self._with(
            prior, F.coalesce("prior_state", F.lit("absent")).alias("prior_state")
        )

    def with_first_run(self, versions: Sequence[int]) -> DataFrame:
        """Return the current trades with the run in which each first appeared.

        ``first_run`` is a 1-based index into ``versions``.
        """
        runs = (
            self.trades.read(before=version + 1).select(
                *LEDGER_KEY, F.lit(run).alias("run")
            )
            for run, version in enumerate(versions, 1)
        )
        first_runs = (
            reduce(DataFrame.union, runs)
            .groupBy(*LEDGER_KEY)
            .agg(F.min("run").alias("run"))
        )
        return self._with(first_runs, F.col("run").alias("first_run"))

    def _with(self, lookup: DataFrame, extra_col: Column) -> DataFrame:
        trades = self.read().drop("trade_no")
        return trades.join(lookup, list(LEDGER_KEY), "left").select(
            *trades.columns, extra_col
        )

    def _store(self, batch: DataFrame, version: int) -> tuple[DataFrame, int]:
        new_fills = self.fills.add_unseen(normalize_fills(batch), version)
        if new_fill_count := new_fills.count():
            self.activity.append(
                steps.summarize_pair_activity(new_fills, self.rules), version
            )
        else:
            self.activity.skip(version)
        log.info("Ledger version %d adds %d fills", version, new_fill_count)
        return new_fills, new_fill_count

    def _upsert(
        self, new_fills: DataFrame, balances: DataFrame, marks: DataFrame, version: int
    ) -> None:
        existing = self.trades.read(before=version)
        rules = self.rules
        old_activity, new_activity = (
            self.activity.read(before=v) for v in (version, version + 1)
        )
        affected_coins = steps.find_affected_coins(
            existing, old_activity, new_fills, balances, rules
        )
        affected_coins = materialize(affected_coins, "disturbed")
        revalued = steps.revalued_trades(existing, affected_coins, marks).select(
            existing.columns
        )
        if affected_coins.isEmpty():
            self.trades.upsert(revalued, version=version)
            return

        stale_trades = materialize(
            steps.find_stale_trades(existing, affected_coins), "unsettled"
        )
        resume_points = steps.resume_points(stale_trades, affected_coins)
        read_ranges = materialize(
            steps.plan_read_ranges(resume_points, new_activity, rules), "stretches"
        )
        months = read_ranges.select(F.explode("fill_months")).distinct().collect()
        fills = self.fills.in_months([month for (month,) in months], before=version + 1)
        rebuilt = mark_to_market(
            steps.rebuild_trades(fills, read_ranges, balances, rules), marks
        )
        self.trades.upsert(
            revalued.union(rebuilt.select(existing.columns)), stale_trades, version
        )


def _build_anchored_timeline(
    fills: DataFrame, balances: DataFrame, rules: Rules
) -> Timeline:
    timeline = fill_timeline(fills, measure_on=fills)
    return price_and_anchor(timeline, balances, get_quote_currencies(fills), rules)
