"""DuckDB reference SQL for the customer queries that do not need a fitted model."""

from riskloom.plans.common_sql import expand_template

CUSTOMERS_WITH_HITS = """(
    SELECT *,
        coalesce(overdue = 1 AND bad_debt = 1 AND forced_stop = 1 AND bounced_check = 1
            AND refused_account = 1 AND flawed_account = 2, false) AS hit_1,
        coalesce(bad_debt = 1 AND forced_stop = 1 AND bounced_check = 1
            AND refused_account = 2, false) AS hit_2,
        coalesce(use_frequency = 5 AND card_spend = 1, false) AS hit_3
    FROM card_customers)"""

CREDIT_RULE_AUDIT = f"""
    SELECT hit_1, hit_2, hit_3, count(*) AS n_customers, count(*) / sum(count(*)) OVER () AS share
    FROM {CUSTOMERS_WITH_HITS} GROUP BY hit_1, hit_2, hit_3"""

_FEATURES = """
    flawed_account overdue bad_debt forced_stop bounced_check refused_account
    card_spend loan_balance personal_income personal_expense family_income
    occupation age_band housing""".split()
_Z_SCORE = "(# - avg(#) OVER ()) / coalesce(nullif(stddev_pop(#) OVER (), 0), 1) AS #"

CREDIT_STANDARDIZED_FEATURES = (
    f"SELECT row_id, {expand_template(_Z_SCORE, _FEATURES)} FROM card_customers"
)
