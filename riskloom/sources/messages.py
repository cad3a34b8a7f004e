"""Dividends, forecasts and unit records, parsed from the raw message feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.dates import parse_yyyymmdd
from riskloom.functions.literals import array_literal
from riskloom.functions.payloads import (
    json_int,
    json_number,
    json_object_or_null,
    json_text,
)
from riskloom.sources.feeds import deduplicate_deliveries
from riskloom.sources.tables import Table

_JSON_PARSERS = {"double": json_number, "int": json_int, "string": json_text}


@dataclass(frozen=True)
class MessageSpec:
    """Defines how messages from a set of feeds are parsed into rows of ``table``.

    ``markets`` maps each feed name to its market. A message is valid if it has a non-null
    ``subject``, a valid date, and a JSON object payload in which ``amount`` is a finite number. The
    table's other non-key columns are optional payload fields.
    """

    table: Table
    markets: Mapping[str, str | None]
    subject: str
    amount: str

    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse this spec's messages into the table's columns, with a ``reason`` if invalid."""
        market_by_feed = F.map_from_arrays(
            array_literal(self.markets, "string"),
            array_literal(self.markets.values(), "string"),
        )
        payload_fields = [
            _JSON_PARSERS[sql_type]("body", name).alias(name)
            for name, sql_type in self.table.columns.items()
            if name not in self.table.key
        ]
        reason = (
            F.when(F.isnull(self.subject), f"no_{self.subject}")
            .when(F.isnull("date"), "bad_date")
            .when(F.isnull("body"), "bad_payload")
            .when(F.isnull(self.amount), f"bad_{self.amount}")
        )
        # The generator blocks predicate pushdown, which would reparse the payload for each filter.
        parsed_payload = F.inline(F.array(F.struct("body", *payload_fields)))
        return (
            messages.filter(F.col("feed").isin(*self.markets))
            .withColumn("body", json_object_or_null("payload"))
            .withColumns(
                {
                    "market": market_by_feed[F.col("feed")],
                    "date": parse_yyyymmdd("date_text"),
                }
            )
            .select(*messages.columns, "market", "date", parsed_payload)
            .withColumn("reason", reason)
            .drop("body")
        )

    def valid(self, messages: DataFrame) -> DataFrame:
        """Return all valid deliveries, including superseded ones."""
        valid_df = self.parse(messages).filter(F.isnull("reason"))
        return valid_df.select("load_id", *self.table.columns, "loaded_at")

    def current(self, messages: DataFrame) -> DataFrame:
        """Return the latest valid message per key. Invalid messages never supersede valid ones."""
        return deduplicate_deliveries(self.valid(messages), self.table)


def _stock_message_table(name: str, payload_fields: Mapping[str, str]) -> Table:
    key = {"market": "string", "stk_code": "string", "date": "date"}
    return Table(name, {**key, **payload_fields}, tuple(key))


DIVIDENDS = MessageSpec(
    _stock_message_table("dividends", {"cash": "double", "note": "string"}),
    markets={"dividend_a": "A", "dividend_hk": "HK"},
    subject="stk_code",
    amount="cash",
)
FORECASTS = MessageSpec(
    _stock_message_table("consensus_forecasts", {"eps": "double", "analysts": "int"}),
    markets={"consensus_a": "A", "consensus_hk": "HK"},
    subject="stk_code",
    amount="eps",
)
UNIT_RECORDS = MessageSpec(
    Table(
        "unit_records",
        {"unit_id": "bigint", "date": "date", "nav": "double", "stock_mv": "double"},
        ("unit_id", "date"),
    ),
    markets={"unit_record": None},
    subject="unit_id",
    amount="nav",
)
