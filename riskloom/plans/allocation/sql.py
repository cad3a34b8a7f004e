"""DuckDB reference SQL for the industry allocation queries."""

from riskloom.plans.common_sql import (
    REPORT_PERIOD_FILTER,
    as_of_join,
    grid,
    with_shared_ctes,
)

UNIT_INDUSTRY_DETAIL = with_shared_ctes(f"""
    SELECT date, unit_id, coalesce(ind_name, ind_code) AS ind_name, sum(weight_ind) AS weight_ind,
        ind_level
    FROM industry_sums LEFT JOIN industry_names USING (ind_code)
    WHERE {REPORT_PERIOD_FILTER} GROUP BY 1, 2, 3, 5""")

UNIT_INDUSTRY_CONCENTRATION = with_shared_ctes(f"""
    SELECT * EXCLUDE (n_industries) FROM concentration WHERE {REPORT_PERIOD_FILTER}""")

HOLDINGS_WITH_INDUSTRY = with_shared_ctes("""
    SELECT date, unit_id, stk_code, mv, weight, ind1, ind2,
        coalesce(n1.ind_name, ind1) AS ind1_name, coalesce(n2.ind_name, ind2) AS ind2_name
    FROM classified
    LEFT JOIN industry_names n1 ON n1.ind_code = ind1
    LEFT JOIN industry_names n2 ON n2.ind_code = ind2""")

TOP_INDUSTRIES = with_shared_ctes(
    """
    SELECT date, unit_id, ind_level, ind_code, coalesce(ind_name, ind_code) AS ind_name, weight_ind,
        avg_rank
    FROM industry_ranks LEFT JOIN industry_names USING (ind_code) WHERE avg_rank <= 3"""
)

EMPTY_PORTFOLIOS = with_shared_ctes(
    """
    SELECT unit_id, if(count(date) = 0, 'no_holdings', 'unclassified') AS reason,
        count(date) AS n_positions
    FROM (SELECT unit_id FROM holdings UNION SELECT l_asset_id FROM user_units)
    LEFT JOIN classified USING (unit_id) GROUP BY unit_id HAVING count(ind1) + count(ind2) = 0"""
)

UNIT_UNCLASSIFIED_WEIGHT = with_shared_ctes(
    """
    SELECT date, unit_id, right(level, 1)::INTEGER AS ind_level,
        count(*) - count(code) AS n_unclassified,
        coalesce(sum(weight) FILTER (code IS NULL), 0) AS weight_unclassified,
        coalesce(sum(abs(weight)) FILTER (code IS NULL), 0) / nullif(sum(abs(weight)), 0)
            AS gross_share
    FROM classified UNPIVOT INCLUDE NULLS (code FOR level IN (ind1, ind2)) GROUP BY ALL"""
)

INDUSTRY_HISTORY_FAULTS = with_shared_ctes("""
    WITH compared AS (
        SELECT m.*, max(coalesce(e.valid_to, 'infinity')) FILTER (e.stk_code IS NOT NULL) AS reach
        FROM memberships m LEFT JOIN memberships e ON e.stk_code = m.stk_code
            AND e.valid_from < m.valid_from AND e.valid_from < coalesce(e.valid_to, 'infinity')
        GROUP BY ALL)
    SELECT * EXCLUDE (reach), nullif(reach, 'infinity') AS covered_until,
        CASE WHEN valid_to <= valid_from THEN 'empty' WHEN valid_from < reach THEN 'overlap'
            WHEN valid_from > reach THEN 'gap' END AS fault
    FROM compared WHERE fault IS NOT NULL""")

ACTIVE_INDUSTRY_WEIGHTS = with_shared_ctes(f"""
    WITH stocks AS (
        SELECT v.*, ind1 FROM {as_of_join(grid("holdings", "derivatives"), "derivatives", "total_mv")} v
        JOIN memberships m ON m.stk_code = v.stk_code
            AND valid_from <= date AND date < coalesce(valid_to, 'infinity')
        QUALIFY row_number() OVER (PARTITION BY date, v.stk_code ORDER BY valid_from DESC) = 1),
    market AS (
        SELECT date, ind1, sum(total_mv) / sum(sum(total_mv)) OVER (PARTITION BY date) AS share
        FROM stocks WHERE total_mv > 0 AND ind1 IS NOT NULL GROUP BY date, ind1),
    units AS (
        SELECT date, unit_id, ind1,
            sum(weight) / sum(sum(weight)) OVER (PARTITION BY date, unit_id) AS share
        FROM classified WHERE mv > 0 AND weight > 0 AND ind1 IS NOT NULL
        GROUP BY date, unit_id, ind1)
    SELECT date, unit_id, ind1, coalesce(units.share, 0) AS unit_share,
        coalesce(offered.share, 0) AS market_share, unit_share - market_share AS active_share
    FROM units
    FULL JOIN (FROM (SELECT DISTINCT date, unit_id FROM units) JOIN market USING (date)) offered
        USING (date, unit_id, ind1)""")

INDUSTRY_ROTATION = with_shared_ctes("""
    WITH ends AS (
        SELECT unit_id, date_trunc('month', date) AS month, max(date) AS date
        FROM holdings GROUP BY ALL),
    steps AS (
        SELECT e.unit_id, e.date, earlier.date AS earlier FROM ends e JOIN ends earlier
            ON earlier.unit_id = e.unit_id AND earlier.month + INTERVAL 1 MONTH = e.month)
    SELECT s.unit_id, s.date, ind_code AS ind1,
        sum(if(w.date = earlier, weight_ind, 0)) AS weight_before,
        sum(if(w.date = s.date, weight_ind, 0)) AS weight_now,
        weight_now - weight_before AS weight_change
    FROM steps s JOIN industry_sums w ON w.unit_id = s.unit_id AND w.date IN (s.date, earlier)
    WHERE ind_level = 1 GROUP BY 1, 2, 3""")

CONCENTRATION_SPELLS = with_shared_ctes("""
    WITH days AS (
        SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY date) AS n
        FROM (SELECT DISTINCT unit_id, date FROM holdings)),
    breaches AS (
        SELECT *, n - row_number() OVER (PARTITION BY unit_id ORDER BY date) AS run
        FROM days JOIN concentration USING (unit_id, date)
        WHERE ind_level = 1 AND round(cr3, 12) > 0.5)
    SELECT unit_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_dates,
        max(cr3) AS peak_cr3
    FROM breaches GROUP BY unit_id, run""")

_MARKET_VALUES = as_of_join(grid("holdings", "derivatives"), "derivatives", "total_mv")

INDUSTRY_ALLOCATION_EFFECTS = with_shared_ctes(
    f"""
    WITH returns AS (
        SELECT date, stk_code, next / adj_close - 1 AS earned
        FROM (
            SELECT *, lead(adj_close) OVER (PARTITION BY stk_code ORDER BY date) AS next
            FROM price_panel)
        WHERE adj_close > 0 AND next > 0),
    stocks AS (
        SELECT v.*, ind1 FROM {_MARKET_VALUES} v
        LEFT JOIN memberships m ON m.stk_code = v.stk_code
            AND valid_from <= date AND date < coalesce(valid_to, 'infinity')
        QUALIFY row_number() OVER (PARTITION BY date, v.stk_code ORDER BY valid_from DESC) = 1),
    market AS (
        SELECT date, coalesce(ind1, 'unclassified') AS code,
            sum(total_mv) / sum(sum(total_mv)) OVER (PARTITION BY date) AS share,
            sum(total_mv * earned) / sum(total_mv) AS mean
        FROM stocks JOIN returns USING (date, stk_code) WHERE total_mv > 0 GROUP BY date, code),
    units AS (
        SELECT date, unit_id, coalesce(ind1, 'unclassified') AS code,
            sum(weight) / sum(sum(weight)) OVER (PARTITION BY date, unit_id) AS share,
            sum(weight * earned) / sum(weight) AS mean
        FROM classified JOIN returns USING (date, stk_code)
        WHERE mv > 0 AND weight > 0 GROUP BY date, unit_id, code)
    SELECT date, unit_id, code AS ind1, coalesce(units.share, 0) AS unit_share,
        coalesce(offered.share, 0) AS market_share,
        coalesce(units.mean, offered.mean) AS unit_return,
        coalesce(offered.mean, overall) AS market_return,
        (unit_share - market_share) * (market_return - overall) AS allocation,
        unit_share * (unit_return - market_return) AS selection
    FROM units
    FULL JOIN (FROM (SELECT DISTINCT date, unit_id FROM units) JOIN market USING (date)) offered
        USING (date, unit_id, code)
    JOIN (SELECT date, sum(share * mean) AS overall FROM market GROUP BY date) USING (date)"""
)
