"""Portfolio exposure queries over a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.latest import latest_per_key
from riskloom.operators.panel import DateAxis, count_stocks
from riskloom.operators.ranking import max_group_size
from riskloom.operators.segments import DEFAULT_K
from riskloom.period import DateLike, Period
from riskloom.plans.allocation.industries import IndustryLookup
from riskloom.plans.common import (
    DEFAULT_BEGIN,
    DEFAULT_END,
    UnitFilter,
    read_permissions,
    create_temp_store,
)
from riskloom.plans.exposure import (
    attribution,
    audit,
    comparison,
    jobs,
    prepared,
    yields,
)
from riskloom.plans.exposure.kernel import (
    unpivot_factors,
    clipped_exposures,
    style_exposures,
)
from riskloom.plans.market.factors import YEAR
from riskloom.plans.market.panels import MarketData
from riskloom.scratch import materialize, scratch_path
from riskloom.sources.feeds import Feeds, RawDeliverySource, repartition_and_deduplicate
from riskloom.sources.messages import DIVIDENDS, FORECASTS
from riskloom.sources.panel_store import PanelStore, estimate_bucket_count
from riskloom.sources.tables import (
    DERIVATIVE_A,
    FEED_MESSAGES,
    HOLDINGS,
    STOCK_DAY,
    STYLE_FACTORS,
    STYLES,
)


def unit_factor_basic(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
    units: UnitFilter = None,
) -> DataFrame:
    """Store and return each portfolio's daily size and listing age exposures."""
    return jobs.BASIC.run_on_folder(spark, data_dir, begin, end, units)


def unit_factor_tech(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
    units: UnitFilter = None,
) -> DataFrame:
    """Store and return each portfolio's daily exposures to the 19 technical factors."""
    return jobs.TECHNICAL.run_on_folder(spark, data_dir, begin, end, units)


def unit_factor_value(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
    units: UnitFilter = None,
) -> DataFrame:
    """Store and return each portfolio's daily earnings, book and sales yield."""
    return jobs.VALUE.run_on_folder(spark, data_dir, begin, end, units)


def unit_factor_style(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
    units: UnitFilter = None,
) -> DataFrame:
    """Store and return each portfolio's daily exposures to the risk model's ten style factors."""
    return jobs.STYLE.run_on_folder(spark, data_dir, begin, end, units)


def roll_unit_factor_tech(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[DateLike] = ("20240627", "20240628"),
) -> DataFrame:
    """Incrementally compute the latest technical exposures at each cutoff, then with all rows."""
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    runs = []
    for run_no, snapshot in enumerate([*map(feeds.loaded_before, cutoffs), feeds], 1):
        latest_day = prepared.roll_technical_exposures(snapshot, store)
        runs.append(
            store.read(jobs.TECHNICAL.table, latest_day).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return reduce(DataFrame.union, runs)


def stored_style_exposure(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Compute the ten style exposures with a shuffle-free bucketed join of positions and scores."""
    feeds = Feeds(spark, data_dir)
    period = Period.parse(begin, end)
    raw_holdings = feeds.deliveries(HOLDINGS).filter(period.covers())
    n_buckets = estimate_bucket_count(
        max_group_size(raw_holdings, ["date"]), len(DateAxis.of(raw_holdings))
    )
    panels = PanelStore(spark, scratch_path(spark, "panels"), n_buckets)
    prepared.store_style_inputs(feeds, panels, period)
    return prepared.bucketed_style_exposures(panels, period)


def unit_factor_profile(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return all 38 exposures in one row per portfolio and date."""
    feeds = Feeds(spark, data_dir)
    period = Period.parse(begin, end)
    tasks = (partial(job.compute, feeds, period, None) for job in jobs.EXPOSURE_JOBS)
    return jobs.merge_exposure_results(run_concurrently(spark, tasks))


def unit_zero_fill_audit(
    spark: SparkSession,
    data_dir: str,
    begin: DateLike = DEFAULT_BEGIN,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Store the four exposure tables and distinguish true zeros from zero-filled exposures."""
    feeds = Feeds(spark, data_dir)
    store = create_temp_store(spark)
    period = Period.parse(begin, end)
    return audit.store_and_audit(feeds, store, period)


def factor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic exposure job on the style scores, clipping and averaging each separately."""
    positions, scores = _read_positions_and_scores(Feeds(spark, data_dir))
    return unpivot_factors(
        clipped_exposures(positions, scores, STYLES, n_stocks=count_stocks(scores))
    )


def renormalized_weights(
    spark: SparkSession, data_dir: str, factor: str = "beta"
) -> DataFrame:
    """Renormalize each portfolio's weights to sum to 1 over the stocks with a ``factor`` value."""
    return attribution.rescaled_weights(
        *_read_positions_and_scores(Feeds(spark, data_dir)), factor
    )


def exposure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score coverage per portfolio and style. Low-coverage exposures are less reliable."""
    return attribution.coverage(*_read_positions_and_scores(Feeds(spark, data_dir)))


def exposure_top_contributors(
    spark: SparkSession, data_dir: str, style: str = "size", leading: int = 3
) -> DataFrame:
    """Return the stocks that contribute most to each portfolio's exposure to ``style``."""
    positions, scores = _read_positions_and_scores(Feeds(spark, data_dir))
    return attribution.top_contributors(positions, scores, style, leading)


def industry_style_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each portfolio's style exposures by level-1 industry."""
    feeds = Feeds(spark, data_dir)
    positions, scores = _read_positions_and_scores(feeds)
    industries = IndustryLookup.read(feeds, DateAxis.of(positions))
    return attribution.industry_contributions(positions, scores, industries)


def active_style_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's style exposures minus those of the float-weighted A-share market."""
    feeds = Feeds(spark, data_dir)
    positions, scores = _read_positions_and_scores(feeds)
    exposures = style_exposures(positions, scores)
    return comparison.compute_active_exposures(
        exposures, scores, feeds.read(DERIVATIVE_A)
    )


def user_book_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily style exposures across all portfolios that each user can access."""
    feeds = Feeds(spark, data_dir)
    return comparison.book_exposures(
        *_read_positions_and_scores(feeds), read_permissions(feeds)
    )


def exposure_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all portfolios by exposure for each style and date."""
    return comparison.peer_ranks(jobs.supplied_style_exposures(Feeds(spark, data_dir)))


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of each style exposure for peer comparison."""
    return comparison.peer_quantiles(
        jobs.supplied_style_exposures(Feeds(spark, data_dir))
    )


def portfolio_style_clusters(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Cluster portfolios into peer groups by their average style exposures."""
    return comparison.cluster_peer_groups(
        jobs.supplied_style_exposures(Feeds(spark, data_dir)), k
    )


def style_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly range and month-over-month drift of each portfolio's style exposures."""
    return comparison.monthly_drift(
        jobs.supplied_style_exposures(Feeds(spark, data_dir))
    )


def unit_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's trailing one-year dividend yield."""
    feeds = Feeds(spark, data_dir)
    messages = DIVIDENDS.valid(feeds.deliveries(FEED_MESSAGES))
    dividends = latest_per_key(messages, STOCK_DAY, "load_id")
    return yields.dividend_yields(feeds.read(HOLDINGS), MarketData(feeds), dividends)


def unit_forecast_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's point-in-time forward earnings yield, without look-ahead bias."""
    feeds = Feeds(spark, data_dir)
    forecasts = FORECASTS.valid(feeds.deliveries(FEED_MESSAGES))
    return yields.forecast_yields(feeds.read(HOLDINGS), MarketData(feeds), forecasts)


def _read_positions_and_scores(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    return feeds.read(HOLDINGS), feeds.read(STYLE_FACTORS)
