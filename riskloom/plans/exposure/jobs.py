"""Jobs for the four exposure tables, which together store 38 exposures per portfolio and date."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.operators.panel import (
    DateAxis,
    count_stocks,
    get_axis_and_stock_count,
    first_dates,
)
from riskloom.operators.winsorize import DEFAULT_WIDTHS, ClipWidths
from riskloom.period import Period
from riskloom.plans.common import UnitJob, UnitFilter, read_daily_positions
from riskloom.plans.exposure.kernel import (
    clipped_exposures,
    style_exposures,
    fill_missing_exposures,
)
from riskloom.plans.market import factors
from riskloom.plans.market.panels import HK_COLUMN_MAPPING, MarketData, trading_days
from riskloom.sources.feeds import RawDeliverySource, repartition_and_deduplicate
from riskloom.sources.tables import (
    DERIVATIVE_A,
    DERIVATIVE_HK,
    STOCK_DAY,
    STOCK_MASTER,
    STYLE_FACTORS,
    STYLES,
    UNIT_DAY,
    Source,
    double_columns,
    unit_day_table,
)

# Market data lookback before the first date. It must span a holiday for size factors, and fill a
# one-year window or span a long trading suspension for technical and valuation factors.
SIZE_LOOKBACK_DAYS = 14
HISTORY_LOOKBACK_MONTHS = 13

SIZE_MEASURES = ("total_mv", "float_mv")
BASIC_FACTORS = factors.SIZE_FACTORS + factors.AGE_FACTORS


@dataclass(frozen=True)
class FactorPanel:
    """Factor values per date and stock, with the date axis and an upper bound on stocks per date."""

    rows: DataFrame
    dates: DateAxis
    n_stocks: int


@dataclass(frozen=True)
class MarketFactors:
    """Configuration for deriving and winsorizing stock factors. Stored tables use the defaults.

    ``only_dates`` restricts the output to those dates without changing their values.
    """

    horizons: Sequence[int] = factors.HORIZONS
    widths: ClipWidths = DEFAULT_WIDTHS
    stand_ins: Mapping[str, str] = field(default_factory=HK_COLUMN_MAPPING.copy)
    only_dates: DateAxis | None = None

    def basic(self, source: Source, period: Period) -> FactorPanel:
        """Compute total market value, float market value, listing age and their logarithms."""
        read_period = period.with_lookback(days=SIZE_LOOKBACK_DAYS)
        market = MarketData(source, read_period, self.stand_ins)
        dates, n_stocks = get_axis_and_stock_count(*market.derivative_tables)
        dates = self._wanted(dates, period)
        calendar = self._wanted(trading_days(source, period), period)
        stock_master = source.read(STOCK_MASTER)
        sizes = factors.size_factors(market.derivative_panel(SIZE_MEASURES, dates))
        raw_tables = (
            RawDeliverySource(source).read(table, read_period)
            for table in (DERIVATIVE_A, DERIVATIVE_HK)
        )
        df = factors.merge_listing_ages(
            sizes, dates, first_dates(*raw_tables), stock_master, calendar
        )
        n_stocks += count_stocks(stock_master)
        return FactorPanel(df, DateAxis(dates.days + calendar.days), n_stocks)

    def technical(self, source: Source, period: Period) -> FactorPanel:
        """Compute distance from the yearly high, momentum, volatility and turnover."""
        market = self._with_history(source, period)
        dates, n_stocks = get_axis_and_stock_count(market.quotes)
        output_dates = self._wanted(dates, period)
        window_dates = dates.leading_up_to(
            output_dates, max([factors.YEAR, *self.horizons])
        )
        df = factors.technical_factors(
            market.trading_panel(window_dates), self.horizons
        )
        return FactorPanel(
            df.filter(output_dates.contains("date")), output_dates, n_stocks
        )

    def value(self, source: Source, period: Period) -> FactorPanel:
        """Compute earnings, book and sales yields."""
        market = self._with_history(source, period)
        dates, n_stocks = get_axis_and_stock_count(*market.derivative_tables)
        dates = self._wanted(dates, period)
        ratios = market.derivative_panel(list(factors.YIELDS.values()), dates)
        return FactorPanel(factors.valuation_yields(ratios), dates, n_stocks)

    def jobs(self) -> tuple[UnitJob, UnitJob, UnitJob]:
        """Return the jobs that store unit exposures to the basic, technical and value factors."""
        return (
            self._job("unit_factor_basic", BASIC_FACTORS, self.basic),
            self._job(
                "unit_factor_tech",
                factors.technical_factor_names(self.horizons),
                self.technical,
            ),
            self._job("unit_factor_value", list(factors.YIELDS), self.value),
        )

    def exposures(
        self,
        positions: DataFrame,
        panel: FactorPanel,
        factor_names: Sequence[str],
        n_positions: int | None = None,
    ) -> DataFrame:
        """Compute the exposure rows to store for these positions, using a prebuilt factor panel."""
        if self.only_dates is not None:
            positions = positions.filter(self.only_dates.contains("date"))
        input_stats = panel.n_stocks, panel.dates, n_positions
        return fill_missing_exposures(
            clipped_exposures(
                positions, panel.rows, factor_names, self.widths, *input_stats
            )
        )

    def _job(
        self,
        table: str,
        factor_names: Sequence[str],
        build_panel: Callable[[Source, Period], FactorPanel],
    ) -> UnitJob:
        def compute(
            source: Source, period: Period, units: UnitFilter = None
        ) -> DataFrame:
            positions, n_positions = read_daily_positions(source, period, units)
            return self.exposures(
                positions, build_panel(source, period), factor_names, n_positions
            )

        return UnitJob(unit_day_table(table, double_columns(factor_names)), compute)

    def _wanted(self, dates: DateAxis, period: Period) -> DateAxis:
        if self.only_dates is not None:
            dates = DateAxis(set(dates.days) & set(self.only_dates.days))
        return dates.within(period)

    def _with_history(self, source: Source, period: Period) -> MarketData:
        return MarketData(
            source, period.with_lookback(months=HISTORY_LOOKBACK_MONTHS), self.stand_ins
        )


def supplied_style_exposures(
    source: Source, period: Period | None = None, units: UnitFilter = None
) -> DataFrame:
    """Compute exposures to the risk model's ten style factors."""
    scores = RawDeliverySource(source).read(STYLE_FACTORS, period)
    n_stocks = count_stocks(scores)
    if "load_id" in scores.columns:
        scores = repartition_and_deduplicate(scores, STYLE_FACTORS, STOCK_DAY)
    positions, n_positions = read_daily_positions(source, period, units)
    return style_exposures(positions, scores, n_stocks, n_positions)


BASIC, TECHNICAL, VALUE = MarketFactors().jobs()
STYLE = UnitJob(
    unit_day_table("unit_factor_style", double_columns(STYLES)),
    supplied_style_exposures,
)

EXPOSURE_JOBS = (BASIC, TECHNICAL, VALUE, STYLE)


def merge_exposure_results(results: Iterable[DataFrame]) -> DataFrame:
    """Merge results on date and unit with full outer join semantics, leaving missing values null.

    Keys must be unique within each result, and null keys never match. Union and aggregation shuffle
    each value once, whereas chained outer joins would reshuffle ever wider rows at each join.
    """
    has_null_key = F.isnull("date") | F.isnull("unit_id")
    tagged = (
        df.withColumn("_apart", F.when(has_null_key, i)) for i, df in enumerate(results)
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    group_keys = [*UNIT_DAY, "_apart"]
    value_aggs = (
        F.max(quoted(name)).alias(name)
        for name in combined.columns
        if name not in group_keys
    )
    return (
        combined.repartition(*UNIT_DAY)
        .groupBy(*group_keys)
        .agg(*value_aggs)
        .drop("_apart")
    )
