"""Data quality checks on the market feeds: missing data, corrections and outliers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import MAD_TO_SIGMA
from riskloom.operators.joins import lookup_join
from riskloom.operators.panel import DateAxis, stock_history_window
from riskloom.operators.winsorize import DEFAULT_WIDTHS
from riskloom.sources.tables import STOCK_DAY

# The relative rank error of an approximate quantile is at most 1 / accuracy.
SKETCH_ACCURACY = 1000


def find_price_gaps(
    prices: DataFrame, stock_master: DataFrame, calendars: Mapping[str, DateAxis]
) -> DataFrame:
    """Find consecutive trading days with no price between each stock's first and last price.

    Each stock uses its own market's calendar. Gaps are derived from adjacent price rows, so the
    missing days are never enumerated.
    """

    def by_market(build_expr: Callable[[DateAxis], Column]) -> Column:
        cases = (
            F.when(F.col("market") == name, build_expr(axis))
            for name, axis in calendars.items()
        )
        return F.coalesce(*cases)

    markets = stock_master.select("stk_code", "market").filter(
        F.col("market").isin(*calendars)
    )
    indexed = lookup_join(prices, markets, ["stk_code"]).withColumns(
        {
            "before": by_market(lambda axis: axis.position("date")),
            "through": by_market(lambda axis: axis.position(F.date_add("date", 1))),
        }
    )
    # A price on a holiday only bounds a gap if it is the stock's first or last price.
    window = stock_history_window()
    is_first_or_last = (
        F.lag("date").over(window).isNull() | F.lead("date").over(window).isNull()
    )
    flagged = indexed.withColumn(
        "bounds", (F.col("through") > F.col("before")) | is_first_or_last
    )
    gaps = flagged.filter("bounds").withColumn("resumes", F.lead("before").over(window))
    return gaps.filter("resumes > through").select(
        "stk_code",
        by_market(lambda axis: F.get(axis.dates(), F.col("through"))).alias(
            "gap_start"
        ),
        by_market(lambda axis: F.get(axis.dates(), F.col("resumes") - 1)).alias(
            "gap_end"
        ),
        (F.col("resumes") - F.col("through")).cast("bigint").alias("n_days"),
    )


def feed_alignment(quotes: DataFrame, derivatives: Sequence[DataFrame]) -> DataFrame:
    """Count stocks per date by feed coverage, and those with corrections, from raw deliveries."""
    feeds = [quotes, *derivatives]
    tagged = (
        df.select(*STOCK_DAY, "load_id", F.lit(i).alias("feed"))
        for i, df in enumerate(feeds)
    )
    deliveries = reduce(DataFrame.union, tagged)
    load_ids = [F.when(F.col("feed") == i, F.col("load_id")) for i in range(len(feeds))]
    stock_days = deliveries.groupBy(*STOCK_DAY).agg(
        (F.min("feed") == 0).alias("quoted"),
        (F.max("feed") > 0).alias("sized"),
        F.greatest(*(F.min(load_id) < F.max(load_id) for load_id in load_ids)).alias(
            "corrected"
        ),
    )
    has_quote = F.col("quoted")
    has_derivative = F.col("sized")
    return stock_days.groupBy("date").agg(
        F.count_if(has_quote & has_derivative).alias("n_both"),
        F.count_if(~has_derivative).alias("n_quote_only"),
        F.count_if(~has_quote).alias("n_derivative_only"),
        F.count_if("corrected").alias("n_corrected"),
    )


def estimate_clip_bounds(panel: DataFrame, measure: str) -> DataFrame:
    """Return the measure's approximate ``median``, ``mad`` and outlier bounds for each date."""
    values = panel.select("date", F.col(measure).alias("value")).filter(
        F.isnotnull("value")
    )
    median = F.percentile_approx("value", 0.5, SKETCH_ACCURACY)
    medians = values.groupBy("date").agg(median.alias("median"))
    deviation = F.abs(F.col("value") - F.col("median"))
    # The medians have one row per date, so they are small enough to broadcast.
    daily_stats = (
        values.join(F.broadcast(medians), "date")
        .groupBy("date", "median")
        .agg(
            F.count("*").alias("n_stocks"),
            F.percentile_approx(deviation, 0.5, SKETCH_ACCURACY).alias("mad"),
        )
    )
    half_width = (
        DEFAULT_WIDTHS.around_median * MAD_TO_SIGMA * F.nullif("mad", F.lit(0.0))
    )
    return daily_stats.select(
        "date",
        "n_stocks",
        "median",
        "mad",
        (F.col("median") - half_width).alias("lower_bound"),
        (F.col("median") + half_width).alias("upper_bound"),
    )
