"""Job inputs and outputs: raw tables, shared transformations and output locations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fillbook.ledger import Ledger
from fillbook.operators.currencies import get_quote_currencies
from fillbook.operators.history import history_start
from fillbook.operators.marks import MarkIndex
from fillbook.operators.pricing import price_fills
from fillbook.operators.timeline import Timeline
from fillbook.operators.trades import (
    aggregate_trades,
    mark_to_market,
    number_trades,
    price_and_anchor,
)
from fillbook.rules import DEFAULT_RULES, Rules
from fillbook.sources.fills import (
    FILL_SCHEMA,
    clean_fills,
    normalize_fills,
    fill_timeline,
)
from fillbook.sources.prices import get_current_marks, mark_history
from fillbook.sources.tables import read_input, stream_input
from fillbook.sources.wallets import coin_balances
from fillbook.storage.fill_table import FillTable
from fillbook.storage.scratch import create_scratch_folder
from fillbook.storage.table import Table


@dataclass(frozen=True)
class Inputs:
    """The ``<name>.parquet`` tables in ``data_dir``. Only the tables a job reads need to exist."""

    spark: SparkSession
    data_dir: str
    rules: Rules = DEFAULT_RULES

    def table(self, name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return read_input(self.spark, name, f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Read a raw input as a file stream from the ``<name>`` directory."""
        return stream_input(self.spark, name, f"{self.data_dir}/{name}")

    @cached_property
    def feed(self) -> DataFrame:
        """The raw fills feed."""
        return self.table("fills")

    @cached_property
    def delivered(self) -> DataFrame:
        """Fills with coin, quote and quantity, for steps that handle duplicates themselves."""
        return normalize_fills(self.feed)

    @cached_property
    def fills(self) -> DataFrame:
        """Deduplicated fills with coin, quote and quantity."""
        return clean_fills(self.feed)

    @cached_property
    def quotes(self) -> DataFrame:
        """The quote currencies used by each account."""
        return get_quote_currencies(self.delivered)

    @cached_property
    def balances(self) -> DataFrame:
        """Each account's current balance per coin."""
        return coin_balances(self.table("wallets"))

    @cached_property
    def marks(self) -> DataFrame:
        """Each coin's current USD price."""
        return get_current_marks(self.table("price_polls"))

    @cached_property
    def past_marks(self) -> MarkIndex:
        """Each coin's USD price history, indexed for as-of lookups."""
        return MarkIndex.of(mark_history(self.table("price_polls")))

    def history_starts(self, as_of: datetime) -> DataFrame:
        """Return the start of each account's history. Fills without a symbol count as activity."""
        executions = self.feed.select("account_id", "created_at", "fill_id").distinct()
        return history_start(executions, as_of)

    def timeline(self, *extra: str) -> Timeline:
        """Return each account's ordered fills, with the trading columns and any ``extra`` ones."""
        return fill_timeline(self.delivered, *extra, measure_on=self.feed)

    def priced_fills(self, *extra: str) -> Timeline:
        """Return all fills with their conversion rates, USD price and cash flow."""
        return price_fills(self.timeline(*extra), self.rules)

    def reported_fills(self, *extra: str) -> Timeline:
        """Return the fills in reported coins, each with its USD value and resulting holding."""
        return price_and_anchor(
            self.timeline(*extra), self.balances, self.quotes, self.rules
        )

    def numbered_fills(self) -> Timeline:
        """Return the fills in reported coins, each with its trade number."""
        return number_trades(self.reported_fills(), self.rules)

    def trades(self) -> DataFrame:
        """Return the trades in reported coins, without marking open trades to market."""
        return aggregate_trades(self.reported_fills(), self.rules)

    def valued_trades(self) -> DataFrame:
        """Return the trades in reported coins with their PnL at the current marks."""
        return mark_to_market(self.trades(), self.marks)


class Outputs:
    """A job's output tables, stored in ``out_dir`` or in a scratch directory if none is given."""

    def __init__(self, spark: SparkSession, out_dir: str | None) -> None:
        self.spark = spark
        self.folder = out_dir or create_scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the output table ``name``."""
        return f"{self.folder}/{name}"

    @property
    def ledger(self) -> Ledger:
        """The ledger shared by initial loads, rebuilds, refreshes, backfills and the watch job."""
        return Ledger(self.spark, self.path("ledger"))

    @property
    def merged_fills(self) -> FillTable:
        """The feed together with all downloaded history that has been merged into it."""
        schema = f"{FILL_SCHEMA}, origin STRING, seq BIGINT"
        return FillTable(self.spark, self.path("merged_fills"), schema)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of a table and return the stored rows."""
        return Table(self.spark, self.path(name), df.schema).replace(df)
