"""DuckDB reference SQL for the position and similarity queries."""

from riskloom.plans.common_sql import (
    REPORT_PERIOD_FILTER,
    as_of_join,
    grid,
    json_number,
    with_shared_ctes,
    valid_messages,
)

_LONG_AND_SHORT = """
    count(*) FILTER (mv > 0) AS n_long, count(*) FILTER (mv < 0) AS n_short,
    sum(if(mv > 0, mv, 0)) AS long_mv, sum(if(mv < 0, mv, 0)) AS short_mv,
    coalesce(sum(weight), 0) AS net_weight"""

_LATEST_LONG_POSITIONS = (
    "(FROM positions QUALIFY date = max(date) OVER (PARTITION BY unit_id) AND mv > 0)"
)


def unit_records(predicate: str = "true") -> str:
    return f"""(
        SELECT unit_id, date, nav, {json_number("stock_mv")} AS reported_mv
        FROM {valid_messages("'unit_record'", "unit_id", "nav")} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY unit_id, date ORDER BY load_id DESC) = 1)"""


UNIT_POSITION_ANALYSIS = with_shared_ctes(f"""
    SELECT date, unit_id, {_LONG_AND_SHORT}, coalesce(sum(abs(weight)), 0) AS gross_weight,
        max(weight) FILTER (mv > 0) AS largest_weight,
        pow(sum(weight) FILTER (mv > 0), 2) / nullif(sum(weight * weight) FILTER (mv > 0), 0)
            AS effective_stocks
    FROM positions WHERE {REPORT_PERIOD_FILTER} GROUP BY ALL""")

UNIT_POSITION_SUMMARY = with_shared_ctes(f"""
    SELECT date, unit_id, coalesce(market, 'unknown') AS market, {_LONG_AND_SHORT}
    FROM positions LEFT JOIN stock_master USING (stk_code) GROUP BY 1, 2, 3""")

UNIT_WEIGHT_TURNOVER = with_shared_ctes("""
    WITH steps AS (
        SELECT *, lag(date) OVER (PARTITION BY unit_id ORDER BY date) AS previous_date
        FROM (SELECT DISTINCT date, unit_id FROM holdings) QUALIFY previous_date IS NOT NULL),
    stocks AS (
        SELECT s.*, stk_code, bool_or(p.date = s.date) AS is_held,
            bool_or(p.date = previous_date) AS was_held, bool_or(weight IS NULL) AS is_unknown,
            sum(if(p.date = s.date, weight, -weight)) AS change
        FROM steps s JOIN positions p ON p.unit_id = s.unit_id AND p.date IN (s.date, previous_date)
        WHERE mv IS DISTINCT FROM 0 GROUP BY ALL)
    SELECT date, unit_id, previous_date, count(*) FILTER (NOT was_held) AS n_opened,
        count(*) FILTER (NOT is_held) AS n_closed, count(*) FILTER (is_unknown) AS n_unknown,
        coalesce(sum(abs(change)) FILTER (NOT is_unknown), 0) / 2 AS turnover
    FROM steps LEFT JOIN stocks USING (date, unit_id, previous_date) GROUP BY ALL""")

STOCK_CROWDING = with_shared_ctes(
    f"""
    SELECT date, stk_code, count(*) AS n_units, sum(mv) AS held_mv,
        max(mv) / sum(mv) AS top_holder_share,
        if(max(float_mv) > 0, sum(mv) / max(float_mv), NULL) AS float_owned
    FROM {as_of_join("positions", "derivatives", "float_mv")} WHERE mv > 0 GROUP BY ALL"""
)

HOLDINGS_RECONCILIATION = with_shared_ctes(f"""
    SELECT *,
        CASE WHEN held_mv IS NULL THEN 'no_positions'
            WHEN reported_mv IS NULL THEN 'not_reported'
            WHEN 1000 * abs(held_mv - reported_mv) <= abs(nav) THEN 'match'
            ELSE 'mismatch' END AS status
    FROM {unit_records()}
    LEFT JOIN (SELECT unit_id, date, sum(coalesce(mv, 0)) AS held_mv FROM positions GROUP BY ALL)
        USING (unit_id, date)""")

USER_PORTFOLIOS = """
    SELECT user_code, l_asset_id AS unit_id, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT date) AS n_dates
    FROM user_units
    LEFT JOIN (SELECT DISTINCT unit_id, date FROM holdings) days ON days.unit_id = l_asset_id
    GROUP BY user_code, l_asset_id"""

HOLDINGS_WEIGHT_MATRIX = with_shared_ctes("""
    WITH kept AS (FROM positions WHERE mv > 0)
    SELECT unit_id, date, list(stk_code ORDER BY stk_code) AS stk_codes,
        list(weight ORDER BY stk_code) AS weights
    FROM (SELECT DISTINCT unit_id, date FROM kept)
    JOIN (SELECT DISTINCT unit_id, stk_code FROM kept) USING (unit_id)
    LEFT JOIN kept USING (unit_id, date, stk_code) GROUP BY ALL""")

PORTFOLIO_OVERLAP_NEIGHBOURS = with_shared_ctes(f"""
    WITH books AS (FROM {_LATEST_LONG_POSITIONS} WHERE weight > 0),
    pairs AS (
        SELECT a.unit_id, b.unit_id AS other_unit_id, count(*) AS n_shared,
            sum(least(a.weight, b.weight)) AS overlap
        FROM books a JOIN books b USING (stk_code) WHERE a.unit_id <> b.unit_id GROUP BY ALL)
    SELECT unit_id,
        row_number() OVER (
            PARTITION BY unit_id ORDER BY round(overlap, 12) DESC, other_unit_id)::INTEGER AS place,
        other_unit_id, n_shared, overlap
    FROM pairs QUALIFY place <= 5""")

PORTFOLIO_FAMILIES = with_shared_ctes(
    f"""
    WITH RECURSIVE books AS (SELECT *, count(*) OVER (PARTITION BY unit_id) AS n FROM {_LATEST_LONG_POSITIONS}),
    links AS (
        SELECT a.unit_id AS here, b.unit_id AS there FROM books a JOIN books b USING (stk_code)
        GROUP BY a.unit_id, b.unit_id, a.n, b.n HAVING 5 * count(*) >= 3 * (a.n + b.n - count(*))),
    reached(unit_id, member) AS (
        FROM links UNION SELECT unit_id, there FROM reached JOIN links ON here = member)
    SELECT unit_id, min(member) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL"""
)

UNIT_ACTIVE_SHARE = with_shared_ctes(f"""
    WITH market AS (
        SELECT date, stk_code, float_mv / sum(float_mv) OVER (PARTITION BY date) AS in_market
        FROM {as_of_join(grid("holdings", "derivatives"), "derivatives", "float_mv")}
        WHERE float_mv > 0),
    book AS (
        SELECT date, unit_id, stk_code,
            weight / sum(weight) OVER (PARTITION BY date, unit_id) AS in_book
        FROM positions WHERE mv > 0 AND weight > 0)
    SELECT date, unit_id, count(in_book) AS n_positions, count(*) - count(in_market) AS n_outside,
        if(count(in_market) > 0, sum(abs(coalesce(in_book, 0) - coalesce(in_market, 0))) / 2, NULL)
            AS active_share
    FROM book
    FULL JOIN (FROM (SELECT DISTINCT date, unit_id FROM book) JOIN market USING (date))
        USING (date, unit_id, stk_code)
    GROUP BY ALL""")
