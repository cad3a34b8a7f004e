"""DuckDB SQL reference implementations of the exposure queries."""

from riskloom.plans.common_sql import (
    REPORT_PERIOD_FILTER,
    STYLES,
    NET_WEIGHT,
    as_of_join,
    clipped,
    expand_template,
    loaded_before,
    with_shared_ctes,
    valid_messages,
)
from riskloom.plans.market import sql as market


def _exposures(panel: str) -> str:
    return f"""(
        SELECT date, unit_id, factor, sum(weight * clipped) / {NET_WEIGHT} AS exposure
        FROM positions JOIN {clipped(panel)} USING (date, stk_code)
        WHERE mv > 0 GROUP BY ALL HAVING exposure IS NOT NULL)"""


def _exposure_table(panel: str, factors: list[str]) -> str:
    columns = expand_template(
        "coalesce(max(exposure) FILTER (factor = '#'), 0) AS #", factors
    )
    return f"SELECT date, unit_id, {columns} FROM {_exposures(panel)} GROUP BY ALL"


def _filter_since(relation: str, start_date: str) -> str:
    return f"(FROM {relation} WHERE date >= '{start_date}')"


def value_table(ratios: str) -> str:
    panel = f"(SELECT date, stk_code, {market.YIELD_COLUMNS} FROM {ratios})"
    return _exposure_table(panel, ["ep_ttm", "bp_lf", "sp_ttm"])


def basic_panel(start_date: str, date_filter: str) -> str:
    return f"""(
        FROM (
            SELECT date, stk_code, {market.SIZE_COLUMNS}
            FROM {market.filled_derivatives(_filter_since("derivatives", start_date))}
            UNION ALL BY NAME {market.STOCK_LISTING_AGE})
        WHERE {date_filter})"""


def basic_table(panel: str) -> str:
    factors = [
        "mv",
        "float_mv",
        "mv_log",
        "float_mv_log",
        "list_years",
        "list_years_log",
    ]
    return _exposure_table(panel, factors)


def technical_table(panel: str) -> str:
    return _exposure_table(panel, market.TECHNICAL_FACTORS)


def filled_derivatives_since(start_date: str, date_filter: str) -> str:
    return f"(FROM {market.filled_derivatives(_filter_since('derivatives', start_date))} WHERE {date_filter})"


_BASIC_PANEL = basic_panel("2023-12-18", REPORT_PERIOD_FILTER)
_BASIC = basic_table(_BASIC_PANEL)
_TECHNICAL_PANEL = market.technical_panel("'2024-01-01'", REPORT_PERIOD_FILTER)
_TECHNICAL = technical_table(_TECHNICAL_PANEL)
_RATIOS = filled_derivatives_since("2022-12-01", REPORT_PERIOD_FILTER)
_VALUE = value_table(_RATIOS)
_STYLE = f"FROM styles_wide WHERE {REPORT_PERIOD_FILTER}"

UNIT_FACTOR_BASIC = with_shared_ctes(_BASIC)
UNIT_FACTOR_TECH = with_shared_ctes(_TECHNICAL)
UNIT_FACTOR_VALUE = with_shared_ctes(_VALUE)
UNIT_FACTOR_STYLE = with_shared_ctes(_STYLE)

STORED_STYLE_EXPOSURE = UNIT_FACTOR_STYLE

_LATEST_PANEL = market.technical_panel(
    market.LATEST_DATE, f"date = {market.LATEST_DATE}"
)

ROLL_UNIT_FACTOR_TECH = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM {loaded_before(cutoff, technical_table(_LATEST_PANEL))}"
    for run_no, cutoff in enumerate(["2024-06-27", "2024-06-28", None], 1)
)

UNIT_FACTOR_PROFILE = with_shared_ctes(
    f"""
    FROM ({_BASIC}) FULL JOIN ({_TECHNICAL}) USING (date, unit_id)
    FULL JOIN ({_VALUE}) USING (date, unit_id) FULL JOIN ({_STYLE}) USING (date, unit_id)"""
)

FACTOR_EXPOSURE = with_shared_ctes(f"FROM {_exposures('scores')}")

RENORMALIZED_WEIGHTS = with_shared_ctes(
    f"""
    WITH usable AS (
        SELECT date, unit_id, stk_code, beta IS NOT NULL AS covered,
            if(beta IS NULL, 0, coalesce(weight, 0)) AS weight
        FROM positions LEFT JOIN scores USING (date, stk_code) WHERE mv > 0)
    SELECT date, unit_id, stk_code, covered, weight / whole AS new_weight FROM usable
    JOIN (SELECT date, unit_id, {NET_WEIGHT} AS whole FROM usable GROUP BY ALL) USING (date, unit_id)"""
)

EXPOSURE_COVERAGE = with_shared_ctes(f"""
    SELECT date, unit_id, factor, count(*) AS n_positions, count(x) AS n_covered,
        coalesce(sum(weight) FILTER (x IS NOT NULL), 0) / {NET_WEIGHT} AS coverage
    FROM (FROM positions LEFT JOIN scores USING (date, stk_code) WHERE mv > 0)
        UNPIVOT INCLUDE NULLS (x FOR factor IN ({expand_template("#", STYLES)}))
    GROUP BY ALL""")

_NET_WEIGHTS = f"(SELECT date, unit_id, {NET_WEIGHT} AS whole FROM scored GROUP BY ALL HAVING whole <> 0)"

EXPOSURE_TOP_CONTRIBUTORS = with_shared_ctes(f"""
    SELECT date, unit_id,
        row_number() OVER (
            PARTITION BY date, unit_id
            ORDER BY round(abs(coalesce(weight, 0) * size), 12) DESC, stk_code)::INTEGER AS place,
        stk_code, coalesce(weight, 0) * size / whole AS contribution
    FROM scored JOIN {_NET_WEIGHTS} USING (date, unit_id) QUALIFY place <= 3""")

INDUSTRY_STYLE_CONTRIBUTION = with_shared_ctes(f"""
    SELECT date, unit_id, coalesce(ind1, 'unclassified') AS ind1,
        sum(coalesce(weight, 0) / whole) AS weight_share,
        {expand_template("sum(coalesce(weight * #, 0) / whole) AS #", STYLES)}
    FROM classified JOIN scores USING (date, stk_code) JOIN {_NET_WEIGHTS} USING (date, unit_id)
    WHERE mv > 0 AND size IS NOT NULL GROUP BY 1, 2, 3""")

ACTIVE_STYLE_EXPOSURE = with_shared_ctes(f"""
    WITH market AS (
        SELECT date, factor, sum(float_mv * coalesce(x, 0)) / sum(float_mv) AS market_exposure
        FROM (FROM scores WHERE size IS NOT NULL)
            UNPIVOT INCLUDE NULLS (x FOR factor IN ({expand_template("#", STYLES)}))
        JOIN a_rows USING (date, stk_code) WHERE float_mv > 0 GROUP BY ALL)
    SELECT *, exposure - market_exposure AS active_exposure
    FROM styles_long LEFT JOIN market USING (date, factor)""")

USER_BOOK_EXPOSURE = with_shared_ctes(
    f"""
    SELECT user_code, date, count(DISTINCT unit_id) AS n_units, sum(mv) AS book_mv,
        {expand_template("sum(mv * coalesce(#, 0)) / sum(mv) AS #", STYLES)}
    FROM scored JOIN (SELECT DISTINCT * FROM user_units) ON l_asset_id = unit_id GROUP BY ALL"""
)

EXPOSURE_PEER_RANK = with_shared_ctes("""
    SELECT *,
        rank() OVER (PARTITION BY date, factor ORDER BY round(exposure, 10) DESC)
        + (count(*) OVER (PARTITION BY date, factor, round(exposure, 10)) - 1) / 2 AS avg_rank,
        count(*) OVER (PARTITION BY date, factor) AS n_units
    FROM styles_long""")

STYLE_DRIFT = with_shared_ctes(
    """
    WITH months AS (
        SELECT unit_id, date_trunc('month', date)::DATE AS month_start, factor, count(*) AS n_dates,
            avg(exposure) AS mean_exposure, max(exposure) - min(exposure) AS exposure_range
        FROM styles_long GROUP BY ALL)
    SELECT m.*, m.mean_exposure - earlier.mean_exposure AS drift
    FROM months m LEFT JOIN months earlier ON earlier.unit_id = m.unit_id
        AND earlier.factor = m.factor AND earlier.month_start + INTERVAL 1 MONTH = m.month_start"""
)

_PRICED_POSITIONS = f"""(
    FROM {as_of_join("positions", "quotes", "adj_close")}
    WHERE mv > 0 AND weight IS NOT NULL AND adj_close > 0)"""

UNIT_DIVIDEND_YIELD = with_shared_ctes(f"""
    WITH dividends AS (
        FROM {valid_messages("'dividend_a', 'dividend_hk'", "stk_code", "cash")}
        QUALIFY row_number() OVER (PARTITION BY stk_code, date ORDER BY load_id DESC) = 1),
    paid AS (
        SELECT p.*, coalesce(sum(cash), 0) AS cash FROM {_PRICED_POSITIONS} p
        LEFT JOIN dividends d ON d.stk_code = p.stk_code AND p.date - d.date BETWEEN 0 AND 364
        GROUP BY ALL)
    SELECT date, unit_id, sum(weight * cash / adj_close) / {NET_WEIGHT} AS dividend_yield
    FROM paid GROUP BY ALL HAVING dividend_yield IS NOT NULL""")

UNIT_FORECAST_YIELD = with_shared_ctes(f"""
    WITH covered AS (
        SELECT p.*, eps FROM {_PRICED_POSITIONS} p
        JOIN {valid_messages("'consensus_a', 'consensus_hk'", "stk_code", "eps")} f
            ON f.stk_code = p.stk_code AND p.date - f.date BETWEEN 0 AND 89
            AND loaded_at::DATE <= p.date
        QUALIFY row_number() OVER (
            PARTITION BY p.unit_id, p.date, p.stk_code ORDER BY f.date DESC, load_id DESC) = 1)
    SELECT date, unit_id, sum(weight * eps / adj_close) / {NET_WEIGHT} AS forecast_yield,
        count(*) AS n_covered
    FROM covered GROUP BY ALL HAVING forecast_yield IS NOT NULL""")


def _zero_fill_audit(table_name: str, table_sql: str, panel: str) -> str:
    return f"""(
        SELECT '{table_name}' AS table_name, date, unit_id, factor, count(*) AS n_positions,
            count(covered) AS n_covered,
            CASE WHEN n_covered = 0 THEN 'no_value'
                WHEN abs(sum(covered)) <= 1e-12 * sum(abs(covered)) THEN 'no_weight'
                ELSE 'real' END AS status
        FROM (
            SELECT *, if(isfinite(x), weight, NULL) AS covered
            FROM (FROM ({table_sql}) UNPIVOT (e FOR factor IN (COLUMNS(* EXCLUDE (date, unit_id)))))
            JOIN positions USING (date, unit_id)
            LEFT JOIN (FROM {panel} UNPIVOT (x FOR factor IN (COLUMNS(* EXCLUDE (date, stk_code)))))
                USING (date, stk_code, factor))
        WHERE abs(e) < 1e-12 AND mv > 0 GROUP BY date, unit_id, factor)"""


_VALUE_PANEL = f"(SELECT date, stk_code, {market.YIELD_COLUMNS} FROM {_RATIOS})"

UNIT_ZERO_FILL_AUDIT = with_shared_ctes(
    f"""
    {_zero_fill_audit("unit_factor_basic", _BASIC, _BASIC_PANEL)}
    UNION ALL {_zero_fill_audit("unit_factor_tech", _TECHNICAL, _TECHNICAL_PANEL)}
    UNION ALL {_zero_fill_audit("unit_factor_value", _VALUE, _VALUE_PANEL)}
    UNION ALL {_zero_fill_audit("unit_factor_style", _STYLE, "(FROM scores WHERE size IS NOT NULL)")}"""
)

_VALUES_AT_RISK = """
    WITH returns AS (
        SELECT date AS scenario, stk_code, adj_close / before - 1 AS earned
        FROM (
            SELECT *, lag(adj_close) OVER (PARTITION BY stk_code ORDER BY date) AS before
            FROM price_panel)
        WHERE adj_close > 0 AND before > 0),
    scenarios AS (
        FROM (SELECT DISTINCT date FROM holdings)
        JOIN (SELECT DISTINCT date AS scenario FROM stock_quotes) ON scenario <= date
        QUALIFY row_number() OVER (PARTITION BY date ORDER BY scenario DESC) <= 243),
    replayed AS NOT MATERIALIZED (
        FROM positions JOIN scenarios USING (date) LEFT JOIN returns USING (scenario, stk_code)),
    worst AS (
        SELECT date, unit_id, coalesce(-sum(weight * earned), 0) AS loss
        FROM replayed GROUP BY date, unit_id, scenario
        QUALIFY row_number() OVER (PARTITION BY date, unit_id ORDER BY loss DESC)
            <= ceil(count(*) OVER (PARTITION BY date, unit_id) / 20)),
    unpriced AS (
        SELECT date, unit_id, sum(gross) AS gross
        FROM (
            SELECT date, unit_id, max(abs(weight)) AS gross
            FROM replayed GROUP BY date, unit_id, stk_code HAVING count(earned) = 0)
        GROUP BY ALL)
    SELECT date, unit_id, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall,
        coalesce(max(gross), 0) AS unpriced_weight
    FROM worst LEFT JOIN unpriced USING (date, unit_id) GROUP BY ALL"""

UNIT_VALUE_AT_RISK = with_shared_ctes(_VALUES_AT_RISK)

UNIT_VAR_BACKTEST = with_shared_ctes(f"""
    WITH limits AS MATERIALIZED ({_VALUES_AT_RISK}),
    outcomes AS (
        SELECT date, stk_code, later / adj_close - 1 AS earned
        FROM (
            SELECT *, lead(adj_close) OVER (PARTITION BY stk_code ORDER BY date) AS later
            FROM price_panel)
        WHERE adj_close > 0 AND later > 0),
    losses AS (
        SELECT date, unit_id, -sum(weight * earned) AS loss
        FROM positions JOIN outcomes USING (date, stk_code) WHERE weight <> 0 GROUP BY ALL),
    tested AS (
        SELECT date, unit_id, loss - value_at_risk AS excess, excess > 1e-12 AS breached
        FROM losses JOIN limits USING (date, unit_id))
    SELECT unit_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_dates,
        count(*) FILTER (breached) AS n_breaches, n_breaches / n_dates AS breach_rate,
        max(excess) FILTER (breached) AS worst_excess
    FROM tested GROUP BY unit_id, month_start""")
