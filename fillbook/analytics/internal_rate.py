"""Money-weighted returns: the daily internal rate of return (IRR) of each trade's cash flows.

Only trades whose outflows all precede their inflows are solved. For those,

    residual(r) = log(inflows discounted at r) - log(outflows discounted at r)

decreases monotonically. The magnitude of its slope lies between the gap from last outflow to first
inflow and the total duration of the trade. These bounds bracket the unique root, which Newton's
method finds in a few iterations, falling back to bisection when it would leave the bracket or stalls.

A trade with few fills has its cash flows collected into an array and is solved within one row.
Larger trades stay distributed, and each iteration is a join and an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.columns import let
from fillbook.functions.numbers import total
from fillbook.functions.times import SECONDS_PER_DAY
from fillbook.operators.relational import lookup_join
from fillbook.operators.trades import TRADE_KEY
from fillbook.storage.scratch import materialize

MIN_PAUSE_SECONDS = 60
MAX_PACKED_FLOWS = 2_000

_CONVERGENCE_TOLERANCE = 1e-13
# Bisection alone narrows any bracket to the tolerance in fewer iterations than this.
_MAX_STEPS = 200
# A converged row skips its remaining iterations in batches of this size.
_RUN_LENGTH = 10
_MICROS_PER_DAY = SECONDS_PER_DAY * 1e6
_SUM_FIELDS = ("received", "received_days", "paid", "paid_days")


def compute_money_weighted_returns(
    trade_fills: DataFrame, max_packed: int = MAX_PACKED_FLOWS
) -> DataFrame:
    """Compute ``paid_usd``, ``received_usd`` and ``daily_rate`` for closed trades with a unique IRR.

    ``trade_fills`` are fills with their trade key and cash flow. ``max_packed`` only selects the
    solver and does not filter trades. The job fails if the solver exceeds the iteration limit.
    """
    flow_time = F.unix_micros("created_at").alias("at")
    fills = materialize(
        trade_fills.select(*TRADE_KEY, flow_time, "cash_usd", "closes_trade"), "flows"
    )
    trades = materialize(_select_solvable_trades(fills), "solvable")
    flow = F.struct("at", "cash_usd").alias("flow")
    flows = fills.where(F.col("cash_usd") != 0).select(*TRADE_KEY, flow)
    fits_in_row = F.col("fill_count") <= max_packed
    results = [_solve_packed(trades.where(fits_in_row), flows)]
    results += _solve_distributed(trades.where(~fits_in_row), flows)
    convergence_error = F.raise_error(
        F.format_string("No rate was found for trade %s %s %s", *TRADE_KEY)
    )
    rate = F.when(_has_converged(F.col("search")), F.col("search.rate")).otherwise(
        convergence_error
    )
    return reduce(DataFrame.unionByName, results).select(
        *TRADE_KEY, "paid_usd", "received_usd", rate.alias("daily_rate")
    )


def _select_solvable_trades(flows: DataFrame) -> DataFrame:
    """Return solvable trades with each side's first and last flow time and the initial solver state."""
    cash, flow_time = F.col("cash_usd"), F.col("at")
    trades = flows.groupBy(*TRADE_KEY).agg(
        (F.bool_or("closes_trade") & F.every(cash.isNotNull())).alias("is_final"),
        F.count("*").alias("fill_count"),
        total(-cash, cash < 0).alias("paid_usd"),
        total(cash, cash > 0).alias("received_usd"),
        F.min(F.when(cash < 0, flow_time)).alias("first_paid"),
        F.max(F.when(cash < 0, flow_time)).alias("last_paid"),
        F.min(F.when(cash > 0, flow_time)).alias("first_received"),
        F.max(F.when(cash > 0, flow_time)).alias("last_received"),
    )
    gap = F.col("first_received") - F.col("last_paid")
    duration = F.col("last_received") - F.col("first_paid")
    log_return = F.log(F.col("received_usd") / F.col("paid_usd"))
    inner_bound, outer_bound = (
        log_return / (span / _MICROS_PER_DAY) for span in (duration, gap)
    )
    state = _build_solver_state(
        inner_bound,
        F.least(inner_bound, outer_bound),
        F.greatest(inner_bound, outer_bound),
        2 * F.abs(outer_bound - inner_bound),
    )
    solvable_trades = trades.where(
        F.col("is_final") & (gap >= MIN_PAUSE_SECONDS * 1_000_000)
    )
    return solvable_trades.withColumn("search", state)


def _solve_packed(trades: DataFrame, flows: DataFrame) -> DataFrame:
    """Solve trades known to have few fills by collecting each trade's cash flows into one row."""

    def step(state: Column) -> Column:
        def add_flow(acc: Column, flow: Column) -> Column:
            terms = _discount_flow(flow, state["rate"])
            return F.struct(
                *((acc[name] + terms[name]).alias(name) for name in _SUM_FIELDS)
            )

        initial_sums = F.struct(*(F.lit(0.0).alias(name) for name in _SUM_FIELDS))
        return F.aggregate(
            "flows", initial_sums, add_flow, lambda sums: _advance_solver(state, sums)
        )

    def iterate(
        initial_state: Column, max_iterations: int, step_fn: Callable[[Column], Column]
    ) -> Column:
        def step_unless_converged(state: Column, _: Column) -> Column:
            return F.when(_has_converged(state), state).otherwise(step_fn(state))

        return F.aggregate(
            F.array_repeat(F.lit(0), max_iterations),
            initial_state,
            step_unless_converged,
        )

    def run_batch(state: Column) -> Column:
        return iterate(state, _RUN_LENGTH, step)

    return (
        lookup_join(flows, trades, TRADE_KEY, "inner")
        .groupBy(*trades.columns)
        .agg(F.sort_array(F.collect_list("flow")).alias("flows"))
        .withColumn(
            "search", iterate(F.col("search"), _MAX_STEPS // _RUN_LENGTH, run_batch)
        )
        .drop("flows")
    )


def _solve_distributed(trades: DataFrame, flows: DataFrame) -> list[DataFrame]:
    """Solve trades of any size in parallel, one iteration per pass. Return DataFrames to union."""
    if trades.isEmpty():
        return []
    flows = materialize(
        lookup_join(flows, trades, TRADE_KEY, "left_semi"), "long-flows"
    )
    state, results = F.col("search"), []
    terms = _discount_flow(F.col("flow"), state["rate"])
    for _ in range(_MAX_STEPS):
        updated_trades = materialize(
            lookup_join(flows, trades, TRADE_KEY, "inner")
            .groupBy(*trades.columns)
            .agg(
                F.struct(
                    *(F.sum(terms[name]).alias(name) for name in _SUM_FIELDS)
                ).alias("sums")
            )
            .withColumn("search", _advance_solver(state, F.col("sums")))
            .drop("sums"),
            "rates",
        )
        results.append(updated_trades.where(_has_converged(state)))
        trades = updated_trades.where(~_has_converged(state))
        if trades.isEmpty():
            break
    return [*results, trades]


def _build_solver_state(
    rate: Column, low: Column, high: Column, step_size: Column
) -> Column:
    """Build the solver state struct: rate estimate, root bracket and last step size."""
    return F.struct(
        rate.alias("rate"),
        low.alias("low"),
        high.alias("high"),
        step_size.alias("moved"),
    )


def _has_converged(state: Column) -> Column:
    return state["moved"] <= _CONVERGENCE_TOLERANCE * F.greatest(
        F.abs(state["rate"]), F.lit(1.0)
    )


def _discount_origin(side: str, rate: Column) -> Column:
    """Return the time of the side's least discounted flow, used as the origin to avoid overflow."""
    return F.when(rate > 0, F.col(f"first_{side}")).otherwise(F.col(f"last_{side}"))


def _discount_flow(flow: Column, rate: Column) -> dict[str, Column]:
    """Return one cash flow's discounted contribution to each sum in ``_SUM_FIELDS``."""
    terms = {}
    for side, amount in (("received", flow["cash_usd"]), ("paid", -flow["cash_usd"])):
        days = (flow["at"] - _discount_origin(side, rate)) / _MICROS_PER_DAY
        terms[side] = F.when(amount > 0, amount * F.exp(-rate * days)).otherwise(0.0)
        terms[f"{side}_days"] = terms[side] * days
    return terms


def _advance_solver(state: Column, sums: Column) -> Column:
    """Return the state after one Newton or bisection step, given the sums at the current rate."""
    rate = state["rate"]
    origin_gap = (
        _discount_origin("received", rate) - _discount_origin("paid", rate)
    ) / _MICROS_PER_DAY
    residual = F.log(sums["received"] / sums["paid"]) - rate * origin_gap
    slope = (
        origin_gap
        + sums["received_days"] / sums["received"]
        - sums["paid_days"] / sums["paid"]
    )

    def apply_step(newton_step: Column) -> Column:
        low = F.when(newton_step > 0, rate).otherwise(state["low"])
        high = F.when(newton_step < 0, rate).otherwise(state["high"])
        use_newton = (rate + newton_step).between(low, high) & (
            2 * F.abs(newton_step) <= state["moved"]
        )
        estimate = F.when(use_newton, rate + newton_step).otherwise((low + high) / 2)
        return _build_solver_state(estimate, low, high, F.abs(estimate - rate))

    return let(residual / slope, apply_step)
