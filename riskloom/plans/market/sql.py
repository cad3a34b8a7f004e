"""DuckDB reference SQL for the stock-level queries."""

from riskloom.plans.common_sql import (
    HORIZONS,
    STYLES,
    as_of_join,
    clipped,
    expand_template,
    grid,
    loaded_before,
    with_shared_ctes,
)

LATEST_DATE = "(SELECT max(date) FROM quotes)"
HISTORY_WINDOW = "WINDOW history AS (PARTITION BY stk_code ORDER BY date)"
RETURN = "adj_close / nullif(lag(adj_close) OVER history, 0) - 1"
HIGH = "max(adj_close) OVER (history ROWS 242 PRECEDING)"
MOMENTUM_COLUMNS = expand_template(
    "adj_close / nullif(lag(adj_close, #) OVER history, 0) - 1 AS mom#", HORIZONS
)
VOLATILITY_COLUMNS = expand_template(
    """if(count(ret) OVER (history ROWS # - 1 PRECEDING) = #,
        sqrt(243) * stddev_samp(ret) OVER (history ROWS # - 1 PRECEDING), NULL) AS std#""",
    HORIZONS,
)
TURNOVER_COLUMNS = expand_template(
    """if(count(turnover) OVER (history ROWS # - 1 PRECEDING) = #,
        avg(turnover) OVER (history ROWS # - 1 PRECEDING), NULL) AS turn#""",
    HORIZONS,
)
SIZE_COLUMNS = """total_mv AS mv, float_mv, ln(if(total_mv > 0, total_mv, NULL)) AS mv_log,
    ln(if(float_mv > 0, float_mv, NULL)) AS float_mv_log"""
YIELD_COLUMNS = """1 / nullif(pe_ttm, 0) AS ep_ttm, 1 / nullif(pb_lf, 0) AS bp_lf,
    1 / nullif(ps_ttm, 0) AS sp_ttm"""
TECHNICAL_FACTORS = [
    "distance_1y",
    *(f"{kind}{days}" for days in HORIZONS for kind in ("mom", "std", "turn")),
]


def technical_panel(begin: str, date_filter: str) -> str:
    lookback_start = f"{begin}::DATE - INTERVAL 13 MONTH"
    derivatives = f"(FROM derivatives WHERE date >= {lookback_start})"
    return f"""(
        WITH recent AS (FROM quotes WHERE date >= {lookback_start}),
        traded AS {as_of_join(grid("recent", "recent"), "recent", "adj_close", "vol")},
        daily AS (
            SELECT *, {RETURN} AS ret, vol / nullif(free_share, 0) AS turnover
            FROM {as_of_join("traded", derivatives, "free_share")} {HISTORY_WINDOW})
        SELECT date, stk_code, adj_close / nullif({HIGH}, 0) - 1 AS distance_1y,
            {MOMENTUM_COLUMNS}, {VOLATILITY_COLUMNS}, {TURNOVER_COLUMNS}
        FROM daily {HISTORY_WINDOW} QUALIFY {date_filter})"""


def filled_derivatives(relation: str = "derivatives") -> str:
    measures = ("total_mv", "float_mv", "free_share", "pe_ttm", "pb_lf", "ps_ttm")
    return as_of_join(grid(relation, relation), relation, *measures)


MERGED_MARKET_PANEL = with_shared_ctes(f"FROM {filled_derivatives()}")

LIMITED_PRICE_FILL = with_shared_ctes(
    f"""
    WITH numbered AS (
        SELECT date, row_number() OVER (ORDER BY date) AS n FROM quotes GROUP BY date),
    priced AS (SELECT *, date AS price_date FROM quotes WHERE adj_close IS NOT NULL)
    SELECT p.date, stk_code, if(today.n - quoted.n <= 5, adj_close, NULL) AS adj_close, price_date,
        (today.n - quoted.n)::INTEGER AS stale_dates
    FROM {as_of_join("price_panel", "priced", "price_date")} p
    JOIN numbered today ON today.date = p.date JOIN numbered quoted ON quoted.date = price_date"""
)

DAILY_RETURNS = with_shared_ctes(
    f"SELECT *, {RETURN} AS ret FROM price_panel {HISTORY_WINDOW}"
)

STOCK_MOMENTUM = with_shared_ctes(
    f"SELECT date, stk_code, {MOMENTUM_COLUMNS} FROM price_panel {HISTORY_WINDOW}"
)

STOCK_DISTANCE_FROM_HIGH = with_shared_ctes(f"""
    SELECT date, stk_code, {HIGH} AS high_1y, adj_close / nullif(high_1y, 0) - 1 AS distance_1y
    FROM price_panel {HISTORY_WINDOW}""")

STOCK_VOLATILITY = with_shared_ctes(
    f"""
    SELECT date, stk_code, {VOLATILITY_COLUMNS}
    FROM (SELECT *, {RETURN} AS ret FROM price_panel {HISTORY_WINDOW}) {HISTORY_WINDOW}"""
)

STOCK_TURNOVER = with_shared_ctes(f"""
    WITH daily AS (
        SELECT date, stk_code, vol / nullif(free_share, 0) AS turnover
        FROM {as_of_join(as_of_join(grid("quotes", "quotes"), "quotes", "vol"), "derivatives", "free_share")})
    SELECT *, {TURNOVER_COLUMNS} FROM daily {HISTORY_WINDOW}""")

STOCK_SIZE_FACTORS = with_shared_ctes(
    f"SELECT date, stk_code, {SIZE_COLUMNS} FROM {filled_derivatives()}"
)

STOCK_VALUATION_YIELDS = with_shared_ctes(
    f"SELECT date, stk_code, {YIELD_COLUMNS} FROM {filled_derivatives()}"
)

STOCK_LISTING_AGE = """
    SELECT date, stk_code, (date - list_date) / 365.25::DOUBLE AS list_years,
        ln(if(list_years > 0, list_years, NULL)) AS list_years_log
    FROM trade_calendar JOIN stock_master ON list_date IS NOT NULL"""

QUOTE_GAPS = with_shared_ctes("""
    WITH priced AS (FROM quotes WHERE adj_close IS NOT NULL),
    lives AS (SELECT stk_code, min(date) AS born, max(date) AS ended FROM priced GROUP BY ALL),
    days AS (
        SELECT stk_code, date FROM lives JOIN stock_master USING (stk_code)
        JOIN trade_calendar ON date BETWEEN born AND ended
        WHERE (market = 'A' AND a_open) OR (market = 'HK' AND hk_open)),
    runs AS (
        SELECT *, count(adj_close) OVER (PARTITION BY stk_code ORDER BY date) AS run
        FROM days LEFT JOIN priced USING (stk_code, date))
    SELECT stk_code, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
    FROM runs WHERE adj_close IS NULL GROUP BY stk_code, run""")

MARKET_FEED_ALIGNMENT = f"""
    WITH {expand_template(
        '''#_cells AS (
            SELECT date, stk_code, count(DISTINCT load_id) AS versions FROM # GROUP BY ALL)''',
        ["stock_quotes", "derivative_a", "derivative_hk"],
    )},
    cells AS (
        SELECT date, q.versions AS quoted, greatest(a.versions, h.versions) AS sized
        FROM stock_quotes_cells q FULL JOIN derivative_a_cells a USING (date, stk_code)
        FULL JOIN derivative_hk_cells h USING (date, stk_code))
    SELECT date, count(quoted + sized) AS n_both,
        count(*) FILTER (sized IS NULL) AS n_quote_only,
        count(*) FILTER (quoted IS NULL) AS n_derivative_only,
        count(*) FILTER (greatest(quoted, sized) > 1) AS n_corrected
    FROM cells GROUP BY date"""

WINSORIZED_FACTORS = with_shared_ctes(f"FROM {clipped('scores')}")

INDUSTRY_NEUTRAL_SCORES = with_shared_ctes("""
    WITH yields AS (
        SELECT date, d.stk_code, ind1, 1 / pe_ttm AS ep_ttm FROM derivatives d
        JOIN memberships m ON m.stk_code = d.stk_code
            AND valid_from <= date AND date < coalesce(valid_to, 'infinity')
        WHERE pe_ttm <> 0
        QUALIFY row_number() OVER (PARTITION BY date, d.stk_code ORDER BY valid_from DESC) = 1)
    SELECT *, count(*) OVER peers AS n_peers,
        if(count(DISTINCT ep_ttm) OVER peers = 1, 0,
            (ep_ttm - avg(ep_ttm) OVER peers) / stddev_pop(ep_ttm) OVER peers) AS score
    FROM yields WHERE ind1 IS NOT NULL WINDOW peers AS (PARTITION BY date, ind1)""")

STYLE_FACTOR_CORRELATION = with_shared_ctes(f"""
    WITH long AS (FROM scores UNPIVOT INCLUDE NULLS (x FOR factor IN ({expand_template("#", STYLES)}))),
    pairs AS (
        SELECT date, a.factor AS factor_a, b.factor AS factor_b,
            if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
        FROM long a JOIN long b USING (date, stk_code) WHERE a.factor < b.factor)
    SELECT date, factor_a, factor_b, count(x) AS n_stocks,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs GROUP BY ALL""")

FACTOR_RANK_CORRELATION = with_shared_ctes(f"""
    WITH ahead AS (SELECT *, lead(adj_close, 20) OVER history AS later FROM price_panel {HISTORY_WINDOW}),
    paired AS (
        SELECT date, factor, x, round(later / adj_close, 12) AS y
        FROM scores UNPIVOT (x FOR factor IN ({expand_template("#", STYLES)}))
        JOIN ahead USING (date, stk_code)
        WHERE adj_close > 0 AND later > 0),
    ranks AS (
        SELECT date, factor, {expand_template(
            '''rank() OVER (PARTITION BY date, factor ORDER BY #)
                + (count(*) OVER (PARTITION BY date, factor, #) - 1) / 2 AS r#''',
            "xy",
        )}
        FROM paired)
    SELECT date, factor, count(*) AS n_stocks,
        if(min(rx) < max(rx) AND min(ry) < max(ry), corr(rx, ry), NULL) AS rank_corr
    FROM ranks GROUP BY ALL HAVING count(*) >= 3""")

FACTOR_QUINTILE_BACKTEST = with_shared_ctes(f"""
    WITH positive AS (FROM quotes WHERE adj_close > 0),
    prices AS {as_of_join(grid("quotes", "positive"), "positive", "adj_close")},
    eligible AS (
        SELECT *, count(*) OVER (PARTITION BY factor, date) AS n,
            row_number() OVER (PARTITION BY factor, date ORDER BY x, stk_code) - 1 AS i
        FROM scores UNPIVOT (x FOR factor IN ({expand_template("#", STYLES)}))
        JOIN prices USING (date, stk_code)),
    bought AS (
        SELECT factor, (1 + 5 * i // n)::INTEGER AS quintile, date AS start, stk_code,
            adj_close AS paid
        FROM eligible WHERE n >= 5
        QUALIFY date = max(date) OVER (PARTITION BY factor, date_trunc('month', date))),
    spans AS (
        SELECT *, lead(start, 1, 'infinity') OVER (PARTITION BY factor ORDER BY start) AS stop
        FROM (SELECT DISTINCT factor, start FROM bought)),
    growths AS (
        SELECT factor, quintile, start, date, stop, count(*) AS n_stocks,
            avg(adj_close / paid) AS growth
        FROM bought JOIN spans USING (factor, start) JOIN prices USING (stk_code)
        WHERE date BETWEEN start AND stop GROUP BY ALL),
    compounded AS (
        SELECT *, growth * product(if(date = stop, growth, 1))
            OVER (PARTITION BY factor, quintile ORDER BY start, date) AS wealth
        FROM growths QUALIFY date < stop)
    SELECT factor, quintile, date, n_stocks, wealth,
        wealth / max(wealth) OVER (PARTITION BY factor, quintile ORDER BY date) - 1 AS drawdown
    FROM compounded""")

_LATEST_FACTORS = f"""
    SELECT stk_code, date, {expand_template("#", TECHNICAL_FACTORS)}
    FROM {technical_panel("'-infinity'", f"date = {LATEST_DATE}")}"""

ROLL_TECHNICAL_FACTORS = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM {loaded_before(cutoff, _LATEST_FACTORS)}"
    for run_no, cutoff in enumerate(["2024-06-27", "2024-06-28", "2024-06-29", None], 1)
)

JOIN_STORED_PANELS = with_shared_ctes("""
    SELECT date, stk_code, q.date IS NOT NULL AS has_quote, d.date IS NOT NULL AS has_derivative,
        s.date IS NOT NULL AS has_style, adj_close, vol,
        d.* EXCLUDE (date, stk_code), s.* EXCLUDE (date, stk_code)
    FROM quotes q FULL JOIN derivatives d USING (date, stk_code)
    FULL JOIN scores s USING (date, stk_code)""")
