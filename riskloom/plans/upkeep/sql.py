"""DuckDB reference SQL for the expected store contents after each maintenance query."""

from riskloom.plans.allocation import sql as allocation
from riskloom.plans.common_sql import (
    REPORT_PERIOD_FILTER,
    STYLES,
    expand_template,
    json_member,
    loaded_before,
    deduplicated_feed,
    with_shared_ctes,
    style_exposures,
    valid_messages,
)
from riskloom.plans.exposure import sql as exposure
from riskloom.plans.market import sql as market
from riskloom.plans.portfolios.sql import unit_records

_INITIAL_LOAD_FILTER = "loaded_at < '2024-04-01'"
_REFRESH_RANGE = "BETWEEN '2024-03-01' AND '2024-06-30'"
_DESK_REFRESH_FILTER = f"""date {_REFRESH_RANGE}
    AND unit_id IN (SELECT l_asset_id FROM user_units WHERE user_code = 'equity_desk')"""


def _upsert_sql(stored: str, incoming: str, key_cols: str) -> str:
    return f"(FROM {incoming} UNION ALL FROM {stored} ANTI JOIN {incoming} USING ({key_cols}))"


def _refreshed_feed(feed: str) -> str:
    return _upsert_sql(
        deduplicated_feed(feed, _INITIAL_LOAD_FILTER),
        deduplicated_feed(feed, f"date {_REFRESH_RANGE}"),
        "date, stk_code",
    )


def _stored_messages(feed: str, amount_col: str, extra_expr: str) -> str:
    return with_shared_ctes(
        f"""
        SELECT if(feed = '{feed}_a', 'A', 'HK') AS market, stk_code, date, {amount_col}, {extra_expr}
        FROM {valid_messages(f"'{feed}_a', '{feed}_hk'", "stk_code", amount_col)}
        WHERE date BETWEEN '2022-11-01' AND '2024-06-30'
        QUALIFY row_number() OVER (PARTITION BY feed, stk_code, date ORDER BY load_id DESC) = 1"""
    )


REFRESH_CALENDAR = "FROM trade_calendar WHERE date <= '2024-06-30'"

REFRESH_QUOTES = f"FROM {_refreshed_feed('stock_quotes')}"

REFRESH_STYLE_FACTORS = f"FROM {_refreshed_feed('style_factors')}"

REFRESH_DERIVATIVES = f"""
    SELECT market, date, stk_code, total_mv, float_mv, free_share, float_share, pe_ttm, pb_lf, pb,
        ps_ttm
    FROM (
        SELECT 'A' AS market, * FROM {_refreshed_feed("derivative_a")}
        UNION ALL BY NAME SELECT 'HK' AS market, * FROM {_refreshed_feed("derivative_hk")})"""

REFRESH_INDUSTRY_MEMBERS = "FROM " + _upsert_sql(
    deduplicated_feed("industry_members", _INITIAL_LOAD_FILTER),
    f"(FROM {deduplicated_feed('industry_members')} WHERE valid_from {_REFRESH_RANGE} OR valid_to {_REFRESH_RANGE})",
    "stk_code, valid_from",
)

REFRESH_DIVIDENDS = _stored_messages(
    "dividend", "cash", json_member("note", "'VARCHAR'", "VARCHAR") + " AS note"
)

REFRESH_CONSENSUS_FORECASTS = _stored_messages(
    "consensus",
    "eps",
    json_member("analysts", "'BIGINT', 'UBIGINT'", "INTEGER") + " AS analysts",
)

_MESSAGE_KINDS = (
    ("'dividend_a', 'dividend_hk'", "stk_code", "cash"),
    ("'consensus_a', 'consensus_hk'", "stk_code", "eps"),
    ("'unit_record'", "unit_id", "nav"),
)

REJECTED_MESSAGES = with_shared_ctes(" UNION ".join(f"""SELECT * EXCLUDE (date, body),
            CASE WHEN {id_col} IS NULL THEN 'no_{id_col}' WHEN date IS NULL THEN 'bad_date'
                WHEN json_type(body) = 'OBJECT' THEN 'bad_{amount_col}' ELSE 'bad_payload' END AS reason
        FROM messages ANTI JOIN {valid_messages(feeds, id_col, amount_col)} USING (load_id)
        WHERE feed IN ({feeds})""" for feeds, id_col, amount_col in _MESSAGE_KINDS))

REFRESH_PORTFOLIO_TABLES = with_shared_ctes(f"""
    WITH stored AS {deduplicated_feed("holdings", _INITIAL_LOAD_FILTER)},
    incoming AS {deduplicated_feed("holdings", _DESK_REFRESH_FILTER)}
    SELECT * EXCLUDE (reported_mv) FROM {_upsert_sql("stored", "incoming", "unit_id, date, stk_code")}
    LEFT JOIN {_upsert_sql(unit_records(_INITIAL_LOAD_FILTER), unit_records(_DESK_REFRESH_FILTER), "unit_id, date")}
        USING (unit_id, date)""")

RESTATE_STYLE_EXPOSURE = with_shared_ctes(f"""
    SELECT date, unit_id,
        CASE WHEN early.date IS NULL THEN 'added' WHEN late.date IS NULL THEN 'kept'
            ELSE 'replaced' END AS status,
        early.size AS size_before, {expand_template("if(late.date IS NULL, early.#, late.#) AS #", STYLES)}
    FROM {style_exposures(deduplicated_feed("holdings", _INITIAL_LOAD_FILTER), deduplicated_feed("style_factors", _INITIAL_LOAD_FILTER))} early
    FULL JOIN styles_wide late USING (date, unit_id)""")

_STORED_TABLES = {
    **{name: name for name in ("trade_calendar", "stock_master", "industry_names")},
    **{
        name: deduplicated_feed(name)
        for name in ("stock_quotes", "derivative_a", "derivative_hk")
    },
    **{
        name: deduplicated_feed(name)
        for name in ("style_factors", "industry_members", "holdings")
    },
    "unit_industry_detail": f"({allocation.UNIT_INDUSTRY_DETAIL})",
    "unit_industry_concentration": f"({allocation.UNIT_INDUSTRY_CONCENTRATION})",
    "unit_factor_basic": f"({exposure.UNIT_FACTOR_BASIC})",
    "unit_factor_tech": f"({exposure.UNIT_FACTOR_TECH})",
    "unit_factor_value": f"({exposure.UNIT_FACTOR_VALUE})",
    "unit_factor_style": f"({exposure.UNIT_FACTOR_STYLE})",
}

FULL_UPDATE_WITH_RESTART = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {relation}"
    for name, relation in _STORED_TABLES.items()
)

VALUE_BACKFILL_WITH_RESTART = with_shared_ctes(exposure.value_table(f"""(
        SELECT days.date, stk_code,
            {expand_template("arg_max(#, d.date) FILTER (# IS NOT NULL) AS #", ["pe_ttm", "pb_lf", "ps_ttm"])}
        FROM (SELECT date FROM derivatives INTERSECT SELECT date FROM holdings) days
        JOIN derivatives d
            ON d.date BETWEEN date_trunc('month', days.date) - INTERVAL 13 MONTH AND days.date
        GROUP BY ALL)"""))

_VALID_SUBJECTS = " UNION ".join(
    f"SELECT load_id, {id_col}::VARCHAR AS subject FROM {valid_messages(feeds, id_col, amount_col)}"
    for feeds, id_col, amount_col in _MESSAGE_KINDS
)

INGEST_NEW_MESSAGES = with_shared_ctes(f"""
    WITH offered AS (
        SELECT DISTINCT load_id, feed, if(date IS NULL, 'unreadable', date_text) AS day, subject,
            CASE WHEN loaded_at < '2024-06-28' THEN 1 WHEN loaded_at < '2024-06-29' THEN 2 ELSE 3
                END AS run_no
        FROM messages LEFT JOIN ({_VALID_SUBJECTS}) USING (load_id)
        WHERE feed IN ({", ".join(feeds for feeds, *_ in _MESSAGE_KINDS)})),
    runs AS (
        SELECT run_no, feed, day, count(*) AS n_new, count(*) - count(subject) AS n_rejected
        FROM offered GROUP BY ALL),
    standing AS (
        SELECT r.*, subject, max(load_id) AS now, max(load_id) FILTER (o.run_no < r.run_no) AS was
        FROM runs r LEFT JOIN offered o
            ON o.feed = r.feed AND o.day = r.day AND o.run_no <= r.run_no AND subject IS NOT NULL
        GROUP BY ALL)
    SELECT run_no, feed, day, n_new, n_rejected, count(now) - count(was) AS n_added,
        count(*) FILTER (now > was) AS n_replaced, count(now) AS n_stored
    FROM standing GROUP BY ALL""")


def _nightly_values(end: str) -> str:
    date_filter = f"date BETWEEN '2024-06-27' AND '{end}'"
    exposure_queries = {
        "basic": exposure.basic_table(exposure.basic_panel("2024-06-13", date_filter)),
        "tech": exposure.technical_table(
            market.technical_panel("'2024-06-27'", date_filter)
        ),
        "value": exposure.value_table(
            exposure.filled_derivatives_since("2023-05-27", date_filter)
        ),
    }
    return _result_values_sql(exposure_queries, date_filter)


def _result_values_sql(market_exposures: dict[str, str], date_filter: str) -> str:
    exposure_queries = {**market_exposures, "style": "FROM styles_wide"}
    wide_queries = {
        f"unit_factor_{name}": f"SELECT 0 AS ind_level, * FROM ({exposure_queries[name]})"
        for name in exposure_queries
    }
    wide_queries["unit_industry_concentration"] = (
        "SELECT * EXCLUDE (n_industries) FROM concentration"
    )
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, date, unit_id, ind_level, item, value FROM ({query})
        UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(* EXCLUDE (date, unit_id, ind_level))))"""
        for name, query in wide_queries.items()
    )
    return f"""
        FROM ({unpivot_sql} UNION ALL
            SELECT 'unit_industry_detail', date, unit_id, ind_level, ind_name, weight_ind
            FROM ({allocation.UNIT_INDUSTRY_DETAIL}))
        WHERE {date_filter}"""


NIGHTLY_UPDATE = f"""
    SELECT 1 AS run_no, * FROM {loaded_before("2024-06-28", _nightly_values("2024-06-27"))}
    UNION ALL SELECT 2, * FROM {loaded_before(None, _nightly_values("2024-06-30"))}"""

_CONCENTRATION_SQL = f"FROM concentration WHERE {REPORT_PERIOD_FILTER}"

RERUN_CHOSEN_UNITS = f"""
    WITH chosen AS (
        SELECT unit_id FROM holdings GROUP BY unit_id
        ORDER BY count(DISTINCT load_id) FILTER (loaded_at >= '2024-07-01')
            / count(DISTINCT load_id) DESC, unit_id
        LIMIT 3)
    SELECT date, unit_id, ind_level, true AS rerun, cr1, cr3, cr5
    FROM ({with_shared_ctes(_CONCENTRATION_SQL)}) SEMI JOIN chosen USING (unit_id)
    UNION ALL SELECT date, unit_id, ind_level, false, cr1, cr3, cr5
    FROM {loaded_before("2024-07-01", _CONCENTRATION_SQL, ["holdings"])}
    ANTI JOIN chosen USING (unit_id)"""


def _market_corrections_sql(
    name: str, exposure_sql: str, since: str, measures: list[str]
) -> str:
    def join_before_and_after(query: str, join_keys: str) -> str:
        before_sql = loaded_before(
            "2024-07-01", query, ["derivative_a", "derivative_hk"]
        )
        return f"{before_sql} early FULL JOIN ({with_shared_ctes(query)}) late USING ({join_keys})"

    input_sql = f"FROM {exposure.filled_derivatives_since(since, REPORT_PERIOD_FILTER)}"
    change_filter = " OR ".join(
        f"early.{measure} IS DISTINCT FROM late.{measure}" for measure in measures
    )
    unpivot_sql = f"FROM ({exposure_sql}) UNPIVOT (x FOR factor IN (COLUMNS(* EXCLUDE (date, unit_id))))"
    return f"""
        SELECT 'unit_factor_{name}' AS table_name, date, unit_id, factor,
            early.x AS value_before, late.x AS value_after
        FROM {join_before_and_after(unpivot_sql, "date, unit_id, factor")}
        WHERE date IN (SELECT date FROM {join_before_and_after(input_sql, "date, stk_code")} WHERE {change_filter})"""


PROPAGATE_MARKET_CORRECTIONS = " UNION ALL ".join(
    _market_corrections_sql(*args)
    for args in (
        ("basic", exposure.UNIT_FACTOR_BASIC, "2023-12-18", ["total_mv", "float_mv"]),
        (
            "value",
            exposure.UNIT_FACTOR_VALUE,
            "2022-12-01",
            ["pe_ttm", "pb_lf", "ps_ttm"],
        ),
    )
)

REPORT_VALUES_SQL = _result_values_sql(
    {
        "basic": exposure.UNIT_FACTOR_BASIC,
        "tech": exposure.UNIT_FACTOR_TECH,
        "value": exposure.UNIT_FACTOR_VALUE,
    },
    REPORT_PERIOD_FILTER,
)
_POSITION_FEEDS = ["holdings", "style_factors", "industry_members"]
VALUE_CHANGED = """coalesce(abs(late.value - early.value) > 1e-9 * greatest(abs(early.value), 1),
    (early.value IS NULL) <> (late.value IS NULL))"""

PROPAGATE_POSITION_CORRECTIONS = f"""
    SELECT table_name, date, unit_id, ind_level, item,
        early.value AS value_before, late.value AS value_after
    FROM {loaded_before("2024-07-01", REPORT_VALUES_SQL, _POSITION_FEEDS)} early
    FULL JOIN ({with_shared_ctes(REPORT_VALUES_SQL)}) late USING (table_name, date, unit_id, ind_level, item)
    WHERE {VALUE_CHANGED}"""

_TECHNICAL_VALUES_SQL = f"""
    FROM ({exposure.UNIT_FACTOR_TECH})
    UNPIVOT (value FOR factor IN (COLUMNS(* EXCLUDE (date, unit_id))))"""
_QUOTE_FEEDS = ["stock_quotes", "derivative_a", "derivative_hk"]

PROPAGATE_QUOTE_CORRECTIONS = f"""
    SELECT date, unit_id, factor, early.value AS value_before, late.value AS value_after
    FROM {loaded_before("2024-07-01", _TECHNICAL_VALUES_SQL, _QUOTE_FEEDS)} early
    FULL JOIN ({with_shared_ctes(_TECHNICAL_VALUES_SQL)}) late USING (date, unit_id, factor)
    WHERE {VALUE_CHANGED}"""
