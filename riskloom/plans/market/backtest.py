"""Backtests of factor-sorted quintile portfolios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import month_start
from riskloom.operators.panel import DateAxis, align_panels, fill_forward
from riskloom.operators.running import with_running_totals
from riskloom.scratch import materialize
from riskloom.sources.tables import STOCK_DAY

N_QUINTILES = 5


def quintile_wealth(
    scores: DataFrame, factors: Sequence[str], prices: DataFrame, axis: DateAxis
) -> DataFrame:
    """Compute ``n_stocks``, ``wealth`` and ``drawdown`` per ``factor``, ``quintile`` and axis date.

    A stock is eligible on a date if it has a score that day and a positive price on or before it.
    Rebalancing happens on each month's last date with at least five eligible stocks, which are
    sorted by score and code and split into quintiles. Each quintile starts with a wealth of 1, is
    equally weighted at each rebalance and holds its shares until the next one.
    """
    panel = materialize(
        fill_forward(prices.filter("adj_close > 0"), axis, ["adj_close"])
    )
    members = _quintile_members(materialize(align_panels(scores, panel)), factors, axis)

    # Shuffle each stock's prices once, as an array, instead of one row per membership and date.
    sorted_prices = F.sort_array(F.collect_list(F.struct("date", "adj_close")))[
        "adj_close"
    ]
    price_paths = (
        panel.groupBy("stk_code").agg(sorted_prices.alias("path")).hint("merge")
    )
    start = F.col("start")
    stop = F.coalesce("next_start", F.lit(len(axis)))
    holding_prices = F.slice(
        "path", start - len(axis) + F.size("path") + 1, stop - start + 1
    )
    portfolio_key = ["factor", "quintile"]
    daily_prices = members.join(price_paths, "stk_code").select(
        *portfolio_key,
        "start",
        "next_start",
        "adj_close",
        F.posexplode(holding_prices).alias("age", "price"),
    )
    period_growth = daily_prices.groupBy(
        *portfolio_key, "start", "next_start", "age"
    ).agg(
        F.count("*").alias("n_stocks"),
        F.avg(F.col("price") / F.col("adj_close")).alias("growth"),
    )

    running_window = Window.partitionBy(*portfolio_key).orderBy("start", "age")
    is_exit_date = F.col("next_start").eqNullSafe(start + F.col("age"))
    starting_wealth = F.product(
        F.when(is_exit_date, F.col("growth")).otherwise(1.0)
    ).over(running_window)
    wealth = period_growth.withColumn(
        "wealth", starting_wealth * F.col("growth")
    ).filter(~is_exit_date)
    date_col = axis.dates()[start + F.col("age")].alias("date")
    drawdown = F.col("wealth") / F.max("wealth").over(running_window) - 1
    return wealth.select(
        *portfolio_key, date_col, "n_stocks", "wealth", drawdown.alias("drawdown")
    )


def _quintile_members(
    eligible: DataFrame, factors: Sequence[str], axis: DateAxis
) -> DataFrame:
    """Return each quintile's stocks with their entry price and holding period as axis positions."""
    counts = eligible.groupBy("date").agg(
        *(F.count(name).alias(name) for name in factors)
    )
    candidate_dates = counts.unpivot("date", list(factors), "factor", "n").filter(
        F.col("n") >= N_QUINTILES
    )
    by_month = candidate_dates.groupBy("factor", month_start("date"))
    rebalance_dates = materialize(
        by_month.agg(F.max("date").alias("date"), F.max_by("n", "date").alias("n"))
        .select("factor", "date", "n", axis.position("date").alias("start"))
        .withColumn(
            "next_start", F.expr("lead(start) OVER (PARTITION BY factor ORDER BY date)")
        )
    )
    scores = eligible.unpivot(
        [*STOCK_DAY, "adj_close"], list(factors), "factor", "value"
    )
    # Safe to broadcast: there is at most one row per factor and month.
    members = scores.filter(F.isnotnull("value")).join(
        F.broadcast(rebalance_dates), ["factor", "date"]
    )
    max_stocks = rebalance_dates.agg(F.max("n")).first()[0] or 0
    order_by = ["value", "stk_code"]
    rank_increment = {"place": F.lit(1)}
    ranked = with_running_totals(
        members, ["factor", "date"], order_by, rank_increment, max_stocks
    )
    return ranked.withColumn(
        "quintile", F.expr(f"int(1 + {N_QUINTILES} * (place - 1) DIV n)")
    )
