"""Shared SQL fragments for the DuckDB reference queries.

The reference queries define each query's expected result, favoring simplicity over scalability.
They share no code with the Spark jobs, and expect each raw table as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

STYLES = (
    "beta momentum size earnyild resvol growth btop leverage liquidty sizenl".split()
)
HORIZONS = (20, 40, 60, 90, 120, 243)
REPORT_PERIOD_FILTER = "date BETWEEN '2024-01-01' AND '2024-06-30'"

_FEEDS = {
    "holdings": ("unit_id, date, stk_code", [], ["mv", "weight"]),
    "stock_quotes": ("date, stk_code", ["market"], ["adj_close", "vol"]),
    "derivative_a": (
        "date, stk_code",
        [],
        "total_mv float_mv free_share pe_ttm pb_lf ps_ttm".split(),
    ),
    "derivative_hk": (
        "date, stk_code",
        [],
        "total_mv float_share pe_ttm pb ps_ttm".split(),
    ),
    "style_factors": ("date, stk_code", [], STYLES),
    "industry_members": ("stk_code, valid_from", ["valid_to", "ind1", "ind2"], []),
}


def expand_template(template: str, values: Iterable) -> str:
    """Substitute each value for ``#`` in the template and join the results with commas."""
    return ", ".join(template.replace("#", str(value)) for value in values)


def deduplicated_feed(feed: str, predicate: str = "true") -> str:
    """Build SQL selecting a feed's latest row per key among deliveries matching ``predicate``."""
    key, other_cols, numeric_cols = _FEEDS[feed]
    finite_exprs = [
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in numeric_cols
    ]
    return f"""(
        SELECT {", ".join([key, *other_cols, *finite_exprs])} FROM {feed} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY load_id DESC) = 1)"""


def json_member(name: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{name}') IN ({json_types})
        THEN try_cast(body ->> '$.{name}' AS {sql_type}) END"""


def json_number(name: str) -> str:
    return json_member(name, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def valid_messages(feeds: str, key_col: str, value_field: str) -> str:
    return f"""(
        SELECT *, {json_number(value_field)} AS {value_field} FROM messages
        WHERE feed IN ({feeds}) AND {key_col} IS NOT NULL AND date IS NOT NULL
            AND isfinite({json_number(value_field)}))"""


def as_of_join(left: str, right: str, *measures: str) -> str:
    """Build SQL adding each measure's latest non-null ``right`` value as of each ``left`` date."""
    joins = " ".join(
        f"""ASOF LEFT JOIN (FROM {right} WHERE {name} IS NOT NULL) m{i}
            ON m{i}.stk_code = r.stk_code AND m{i}.date <= r.date"""
        for i, name in enumerate(measures)
    )
    select_list = ", ".join(f"m{i}.{name}" for i, name in enumerate(measures))
    return f"(SELECT r.*, {select_list} FROM {left} r {joins})"


def grid(dates_table: str, stocks_table: str) -> str:
    """Build SQL pairing each stock with every date from its first date in ``stocks_table`` onward."""
    return f"""(
        SELECT date, stk_code FROM (SELECT DISTINCT date FROM {dates_table})
        JOIN (SELECT stk_code, min(date) AS first_date FROM {stocks_table} GROUP BY ALL)
            ON date >= first_date)"""


def clipped(panel: str) -> str:
    """Build SQL for a panel's non-null values after each winsorization step, in long format."""
    return f"""(
        WITH raw AS (
            FROM {panel} UNPIVOT (raw_value FOR factor IN (COLUMNS(* EXCLUDE (date, stk_code))))),
        centred AS (SELECT *, median(raw_value) OVER (PARTITION BY date, factor) AS mid FROM raw),
        spread AS (
            SELECT *,
                3 * 1.4826 * median(abs(raw_value - mid)) OVER (PARTITION BY date, factor) AS far
            FROM centred),
        once AS (
            SELECT date, stk_code, factor, raw_value,
                if(far > 0, least(greatest(raw_value, mid - far), mid + far), raw_value)
                    AS mad_clipped
            FROM spread),
        moments AS (
            SELECT *, avg(mad_clipped) OVER w AS mid, 3 * stddev_samp(mad_clipped) OVER w AS far
            FROM once WINDOW w AS (PARTITION BY date, factor))
        SELECT * EXCLUDE (mid, far),
            if(far > 0, least(greatest(mad_clipped, mid - far), mid + far), mad_clipped) AS clipped
        FROM moments)"""


# Sum of the weights, or null if they net to zero in decimal arithmetic.
NET_WEIGHT = "if(sum(weight::DECIMAL(30, 15)) <> 0, sum(weight), NULL)"


def style_exposures(positions: str, scores: str) -> str:
    return f"""(
        SELECT date, unit_id, {expand_template(f"coalesce(sum(weight * #), 0) / {NET_WEIGHT} AS #", STYLES)}
        FROM {positions} JOIN {scores} USING (date, stk_code)
        WHERE mv > 0 AND size IS NOT NULL GROUP BY date, unit_id)"""


_SHARED_CTES = f"""
WITH positions AS {deduplicated_feed("holdings")},
quotes AS {deduplicated_feed("stock_quotes")},
scores AS {deduplicated_feed("style_factors")},
memberships AS {deduplicated_feed("industry_members")},
a_rows AS {deduplicated_feed("derivative_a")},
derivatives AS (
    FROM a_rows
    UNION ALL
    SELECT date, stk_code, total_mv, total_mv, float_share, pe_ttm, pb, ps_ttm
    FROM {deduplicated_feed("derivative_hk")} ANTI JOIN a_rows USING (date, stk_code)),
price_panel AS (
    FROM {as_of_join(grid("quotes", "quotes"), "quotes", "adj_close")} WHERE adj_close IS NOT NULL),
classified AS (
    SELECT p.*, ind1, ind2 FROM positions p
    LEFT JOIN memberships m ON m.stk_code = p.stk_code
        AND valid_from <= date AND date < coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY unit_id, date, p.stk_code ORDER BY valid_from DESC) = 1),
industry_sums AS (
    SELECT date, unit_id, right(level, 1)::INTEGER AS ind_level, ind_code,
        coalesce(sum(weight), 0) AS weight_ind
    FROM classified UNPIVOT (ind_code FOR level IN (ind1, ind2)) GROUP BY ALL),
industry_ranks AS (
    SELECT *,
        rank() OVER (PARTITION BY date, unit_id, ind_level ORDER BY round(weight_ind, 12) DESC)
        + (count(*) OVER (PARTITION BY date, unit_id, ind_level, round(weight_ind, 12)) - 1) / 2
        AS avg_rank
    FROM industry_sums),
concentration AS (
    SELECT date, unit_id, ind_level, count(*) AS n_industries,
        {expand_template("sum(if(avg_rank <= #, weight_ind, 0)) AS cr#", (1, 3, 5))}
    FROM industry_ranks GROUP BY ALL),
scored AS (FROM positions JOIN scores USING (date, stk_code) WHERE mv > 0 AND size IS NOT NULL),
styles_wide AS {style_exposures("positions", "scores")},
styles_long AS (FROM styles_wide UNPIVOT (exposure FOR factor IN ({expand_template("#", STYLES)}))),
messages AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9]{{8}}') AND date_text >= '0001'
            THEN try_strptime(date_text, '%Y%m%d')::DATE END AS date,
        CASE WHEN json_valid(payload) THEN payload END AS body
    FROM feed_messages)
"""


def with_shared_ctes(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs to ``query``."""
    return f"{_SHARED_CTES} FROM ({query})"


def loaded_before(cutoff: str | None, query: str, feeds: Iterable[str] = _FEEDS) -> str:
    """Restrict ``with_shared_ctes(query)`` to feed rows loaded before ``cutoff``, if given."""
    cte_template = f"# AS (FROM main.# WHERE loaded_at < '{cutoff or 'infinity'}')"
    return f"(WITH {expand_template(cte_template, feeds)} FROM ({with_shared_ctes(query)}))"
