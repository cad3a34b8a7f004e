"""Small synthetic raw tables that cover the edge cases the schemas allow.

These include stocks listed in both markets, rows dated on holidays, negative and infinite prices,
weights that sum to zero, nested or inverted membership intervals, duplicate industry names, and
holdings outside the default report range.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources import tables

RAW_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.Table)
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
A_STOCKS = [*(f"A{n}" for n in range(9)), "BOTH", "a0", "A0 ", "Ａ", "\U0001d400"]
HK_STOCKS = ["H0", "H1", "H2", "BOTH"]
DAYS = [date(2022, 11, 21) + timedelta(n) for n in range(595)]

# Deliberately malformed payloads; "#" is a placeholder for the name of the amount field.
PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    '[{"#": 1}]',
    '{"#": 1',
    '{"#": 1} trailing',
    '{"#": 1}]',
    "{'#': 1}",
    '{"#": "1.5"}',
    '{"#": true}',
    '{"#": null}',
    '{"#": [1]}',
    '{"inner": {"#": 1}}',
    ' {\n"#" : 2e-1, "analysts": 3.5, "note": 7, "stock_mv": "9"} ',
    '{"#": -3, "analysts": 2147483648, "note": " \\u4e2d\\n\\"x\\" ", "stock_mv": null}',
    '{"#": 0, "analysts": "4", "note": "", "stock_mv": 0}',
]
DATE_TEXTS = [
    None,
    "",
    "20240231",
    "2024-01-05",
    "2024015",
    "20240105\n",
    " 20240105",
    "２０２４０１０５",
]
REMARKS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "slash\\",
    "#1",
    "007",
    "𠀀",
]


def write(folder: Path, rows: Mapping[str, Sequence[tuple]]) -> str:
    """Write every raw table to ``folder`` as Parquet. Tables missing from ``rows`` are empty."""
    for table in RAW_TABLES:
        pq.write_table(
            to_arrow(table, rows.get(table.name, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def to_arrow(table: tables.Table, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in table.columns.items()
    ]
    if not table.snapshot:
        fields = [("load_id", pa.int64()), *fields, ("loaded_at", pa.timestamp("us"))]
    schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def generate_raw_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _RawTableGenerator(seed)
    return {table.name: getattr(generator, table.name)() for table in RAW_TABLES}


class _RawTableGenerator(random.Random):
    def trade_calendar(self) -> list[tuple]:
        weekdays = [day for day in DAYS if day.weekday() < 5 and self.random() < 0.98]
        return [(day, self.random() < 0.9, self.random() < 0.9) for day in weekdays]

    def stock_master(self) -> list[tuple]:
        markets = {
            **dict.fromkeys(A_STOCKS[1:], "A"),
            **dict.fromkeys(HK_STOCKS, "HK"),
            "A1": "B",
        }
        ipo_dates = [None, date(1999, 1, 4), date(2024, 3, 29), *self.sample(DAYS, 5)]
        return [
            (code, market, " name", self.choice(ipo_dates))
            for code, market in markets.items()
        ]

    def industry_names(self) -> list[tuple]:
        return [
            ("I0", "能源"),
            ("I1", "能源"),
            ("I2", "I3"),
            ("I4", "材料"),
            ("J0", "材料"),
        ]

    def user_units(self) -> list[tuple]:
        users = ["equity_desk", "equity_desk", "Equity_Desk", "equity_desk ", ""]
        return [(self.choice(users), self.randrange(-1, 17)) for _ in range(40)]

    def card_customers(self) -> list[tuple]:
        def random_code(max_code: int) -> int | None:
            return (
                self.choice([None, 0])
                if self.random() < 0.03
                else self.randint(1, max_code)
            )

        max_codes = [2, 2, 2, 2, 2, 2, 5, 3, 1, 7, 5, 6, 22, 9, 6]
        return [
            (3 * n, *map(random_code, max_codes), "区", self.choice(REMARKS))
            for n in range(600)
        ]

    def holdings(self) -> list[tuple]:
        days = [date(2023, 12, 29), date(2024, 3, 31), date(2024, 7, 2)]
        days += self.sample(DAYS[400:], 25)
        codes = [*A_STOCKS, "H0", "H1", "?"]
        portfolios = {unit: self.sample(codes, 1 + unit % 9) for unit in range(-1, 11)}
        portfolios |= {
            11: ["?"],
            12: portfolios[8],
            13: portfolios[8][1:],
            2**62: portfolios[7],
        }
        keys = [
            (unit, day, code)
            for unit, portfolio in portfolios.items()
            for day in self.sample(days, 16)
            for code in portfolio
        ]
        weights = [0.1, 0.1, 0.2, 0.2, 0.3, -0.1, -0.3, 0.55]
        return self._deliver(
            keys, lambda: (self._number(-100, 900), self._dirty(self.choice(weights)))
        )

    def stock_quotes(self) -> list[tuple]:
        keys = self._stock_days([*A_STOCKS[:-1], *HK_STOCKS[:-1]], DAYS)
        return self._deliver(
            keys,
            lambda: (
                self.choice(["A", "HK"]),
                self._number(9, 11, 0.01),
                self._number(1, 99),
            ),
        )

    def derivative_a(self) -> list[tuple]:
        return self._deliver(
            self._stock_days(A_STOCKS[2:], DAYS), lambda: self._numbers(6, -2, 50)
        )

    def derivative_hk(self) -> list[tuple]:
        return self._deliver(
            self._stock_days(HK_STOCKS, DAYS), lambda: self._numbers(5, -2, 50)
        )

    def style_factors(self) -> list[tuple]:
        def random_scores() -> tuple:
            return (
                *self._numbers(8, -2, 2, 0.1),
                self.choice([0.1, 0.1, 0.1, 5.0]),
                0.7,
            )

        return self._deliver(self._stock_days(A_STOCKS, DAYS[380:]), random_scores)

    def industry_members(self) -> list[tuple]:
        def random_membership() -> tuple:
            level_one = self.choice([None, *(f"I{n}" for n in range(7))])
            valid_to = self.choice([None, self.choice(DAYS[400:])])
            return valid_to, level_one, self.choice([None, "J0", "J1"])

        codes = [*A_STOCKS, *HK_STOCKS[:2]]
        keys = [
            (code, day)
            for code in codes
            for day in [date(1990, 1, 1), *self.sample(DAYS[300:], 3)]
        ]
        return self._deliver(keys, random_membership)

    def feed_messages(self) -> list[tuple]:
        amount_fields = {
            "dividend_a": "cash",
            "dividend_hk": "cash",
            "DIVIDEND_A": "cash",
        }
        amount_fields |= {
            "consensus_a": "eps",
            "consensus_hk": "eps",
            "unit_record": "nav",
        }
        rows = []
        for load_id in range(2500):
            feed = self.choice(list(amount_fields))
            day = self.choice(DAYS[::12] + DAYS[400:440])
            amount = self.randrange(1, 900) / 100
            valid_template = (
                f'{{"#": {amount}, "analysts": 5, "note": "n", "stock_mv": 0}}'
            )
            template = self.choice(PAYLOADS) if self.random() < 0.3 else valid_template
            entity_key = self.choice([None, *range(8)]), self.choice(
                [None, *A_STOCKS[:7], "H0"]
            )
            date_text = (
                self.choice(DATE_TEXTS) if self.random() < 0.1 else f"{day:%Y%m%d}"
            )
            payload = template and template.replace("#", amount_fields[feed])
            loaded_at = self._arrival(day, -3, 0, 0, 20, 120)
            rows.append((load_id, feed, *entity_key, date_text, payload, loaded_at))
        return self._with_resends(rows)

    def _stock_days(self, codes: Sequence[str], days: Sequence[date]) -> list[tuple]:
        keys = []
        for code in codes:
            start = self.choice([0, 0, 0, len(days) - 150])
            gap_start = self.randrange(len(days))
            active_days = (
                days[start:gap_start]
                + days[max(start, gap_start) + self.choice([3, 40]) :]
            )
            for day in active_days:
                if self.random() < (0.95 if day.weekday() < 5 else 0.01):
                    keys.append((day, code))
        return keys

    def _deliver(
        self, keys: Sequence[tuple], make_values: Callable[[], tuple]
    ) -> list[tuple]:
        """Generate a row per key, plus a second version of some, with shuffled load IDs."""
        keys = [*keys, *self.sample(keys, len(keys) // 8)]
        self.shuffle(keys)
        rows = []
        for load_id, key in enumerate(keys):
            day = next(part for part in key if isinstance(part, date))
            rows.append(
                (load_id - 50, *key, *make_values(), self._arrival(day, 0, 0, 0, 1, 45))
            )
        return self._with_resends(rows)

    def _with_resends(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
        self.shuffle(rows)
        return rows

    def _arrival(self, day: date, *delays: int) -> datetime:
        arrival_date = day + timedelta(self.choice(delays))
        return datetime.combine(arrival_date, self.choice([time.min, time.max]))

    def _dirty(self, value: float, error_rate: float = 0.05) -> float | None:
        corrupt_values = [
            None,
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -value,
            100 * value,
        ]
        return self.choice(corrupt_values) if self.random() < error_rate else value

    def _number(
        self, low: float, high: float, error_rate: float = 0.05
    ) -> float | None:
        return self._dirty(round(self.uniform(low, high), 2), error_rate)

    def _numbers(
        self, count: int, low: float, high: float, error_rate: float = 0.02
    ) -> tuple:
        return tuple(self._number(low, high, error_rate) for _ in range(count))
