"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.functions.literals import quoted
from riskloom.functions.numeric import finite
from riskloom.operators.joins import lookup_join
from riskloom.period import Period

STOCK_DAY = ("date", "stk_code")
UNIT_DAY = ("date", "unit_id")

# Unit filter: a short list of ids, a DataFrame of any size with a `unit_id` column, or None for all.
UnitIds = Sequence[int] | DataFrame | None

# The ten supplied style factor scores, using the feed's spelling.
STYLES = (
    "beta",
    "momentum",
    "size",
    "earnyild",
    "resvol",
    "growth",
    "btop",
    "leverage",
    "liquidty",
    "sizenl",
)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, its columns with their SQL types, and its primary key.

    A ``snapshot`` table arrives as a full load. Other inputs arrive as numbered incremental
    deliveries, and the highest-numbered delivery for each key takes precedence.

    A store partitions a table by its ``date_column``, at the table's ``grain`` if set and otherwise
    the store's. A table with no date column may be hashed into ``buckets`` by its first key column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    snapshot: bool = False
    dated_by: str | None = None
    grain: str | None = None
    buckets: int = 0

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def delivery_schema(self) -> str:
        columns = {"load_id": "bigint", **self.columns, "loaded_at": "timestamp_ntz"}
        return replace(self, columns=columns).schema

    @property
    def numbered(self) -> Table:
        """The table as stored, with a ``load_id`` column unless it is a snapshot."""
        columns = {**self.columns, "load_id": "bigint"}
        return self if self.snapshot else replace(self, columns=columns)

    @property
    def file_order(self) -> list[str]:
        """The key columns in file sort order: ``unit_id``, then ``date``, then the rest."""
        return sorted(self.key, key=lambda name: (name != "unit_id", name != "date"))

    @property
    def ranged_by(self) -> list[str]:
        """The leading key columns for which a store records per-file min/max statistics."""
        supported_types = ("int", "bigint", "string", "date")
        return list(
            takewhile(
                lambda name: self.columns[name] in supported_types, self.file_order[:2]
            )
        )

    @property
    def date_column(self) -> str | None:
        """``date`` for a time series, otherwise ``dated_by``, which the key must determine."""
        return "date" if "date" in self.key and not self.snapshot else self.dated_by

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match this schema, setting non-finite numbers to null.

        A missing column is an error, since filling it with nulls would overwrite valid values.
        """
        dtypes = dict(rows.dtypes)
        if missing := [name for name in self.columns if name not in dtypes]:
            raise ValueError(
                f"rows for {self.name} lack the columns {', '.join(missing)}"
            )
        return rows.select(
            *(
                _cast_column(name, dtypes[name], sql_type)
                for name, sql_type in self.columns.items()
            )
        )


def _cast_column(name: str, source_type: str, wanted: str) -> Column:
    cast_sql = f"CAST({quoted(name)} AS {wanted})"
    if wanted == "double":
        return finite(cast_sql).alias(name)
    if (source_type, wanted) == ("string", "date"):
        return F.coalesce(parse_yyyymmdd(quoted(name)), F.expr(cast_sql)).alias(name)
    return F.expr(cast_sql).alias(name)


class Source(Protocol):
    """A job's input source: either the raw feeds or the store they were loaded into."""

    spark: SparkSession

    def read(
        self, table: Table, period: Period | None = None, unit_ids: UnitIds = None
    ) -> DataFrame:
        """Read the table's current rows, optionally filtered by date and unit."""


def filter_by_period_and_units(
    rows: DataFrame, period: Period | None, unit_ids: UnitIds
) -> DataFrame:
    """Filter by date and unit. Dates and id lists are pushed down to skip Parquet row groups."""
    rows = rows.filter(period.covers()) if period else rows
    if isinstance(unit_ids, DataFrame):
        return lookup_join(rows, unit_ids.select("unit_id"), ["unit_id"], "left_semi")
    return (
        rows if unit_ids is None else rows.filter(F.col("unit_id").isin(list(unit_ids)))
    )


def double_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def stock_day_table(name: str, columns: Mapping[str, str]) -> Table:
    return Table(name, {"date": "date", "stk_code": "string", **columns}, STOCK_DAY)


def unit_day_table(name: str, columns: Mapping[str, str], *extra_keys: str) -> Table:
    return Table(
        name, {"date": "date", "unit_id": "bigint", **columns}, UNIT_DAY + extra_keys
    )


HOLDINGS = Table(
    "holdings",
    {
        "unit_id": "bigint",
        "date": "date",
        "stk_code": "string",
        **double_columns(["mv", "weight"]),
    },
    ("unit_id", "date", "stk_code"),
)
QUOTES = stock_day_table(
    "stock_quotes", {"market": "string", **double_columns(["adj_close", "vol"])}
)
DERIVATIVE_A = stock_day_table(
    "derivative_a",
    double_columns(["total_mv", "float_mv", "free_share", "pe_ttm", "pb_lf", "ps_ttm"]),
)
DERIVATIVE_HK = stock_day_table(
    "derivative_hk",
    double_columns(["total_mv", "float_share", "pe_ttm", "pb", "ps_ttm"]),
)
STYLE_FACTORS = stock_day_table("style_factors", double_columns(STYLES))
INDUSTRY_MEMBERS = Table(
    "industry_members",
    {
        "stk_code": "string",
        "valid_from": "date",
        "valid_to": "date",
        "ind1": "string",
        "ind2": "string",
    },
    ("stk_code", "valid_from"),
)
FEED_MESSAGES = Table(
    "feed_messages",
    {
        "feed": "string",
        "unit_id": "bigint",
        "stk_code": "string",
        "date_text": "string",
        "payload": "string",
    },
    ("feed", "unit_id", "stk_code", "date_text"),
)
STOCK_MASTER = Table(
    "stock_master",
    {
        "stk_code": "string",
        "market": "string",
        "stk_name": "string",
        "list_date": "date",
    },
    ("stk_code",),
    snapshot=True,
)
INDUSTRY_NAMES = Table(
    "industry_names",
    {"ind_code": "string", "ind_name": "string"},
    ("ind_code",),
    snapshot=True,
)
TRADE_CALENDAR = Table(
    "trade_calendar",
    {"date": "date", "a_open": "boolean", "hk_open": "boolean"},
    ("date",),
    snapshot=True,
)
USER_UNITS = Table(
    "user_units",
    {"user_code": "string", "l_asset_id": "bigint"},
    ("user_code", "l_asset_id"),
    snapshot=True,
)

# Maps each integer-coded card customer column to its header in the source file.
CUSTOMER_HEADERS = {
    "flawed_account": "瑕疵户",
    "overdue": "逾期",
    "bad_debt": "呆账",
    "forced_stop": "强制停卡记录",
    "bounced_check": "退票",
    "refused_account": "拒往记录",
    "use_frequency": "频率",
    "card_spend": "月刷卡额",
    "loan_balance": "借款余额",
    "personal_income": "个人月收入",
    "personal_expense": "个人月开销",
    "family_income": "家庭月收入",
    "occupation": "职业",
    "age_band": "年龄",
    "housing": "住家",
}
CARD_CUSTOMERS = Table(
    "card_customers",
    {
        "row_id": "bigint",
        **dict.fromkeys(CUSTOMER_HEADERS, "int"),
        "district": "string",
        "remark": "string",
    },
    ("row_id",),
    snapshot=True,
)
