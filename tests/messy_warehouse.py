"""Generate a small random warehouse with frequent nulls, duplicates, ties, overlaps and malformed strings.

All values, including the deliberately malformed date strings, are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ROWS = {
    "sell_out": 900,
    "stock": 500,
    "prices": 250,
    "promos": 150,
    "assort_matrix": 150,
    "forecast": 400,
    "product_life": 40,
}
MARKET_LIFE_ROWS = {"location_life": 14, "customer_life": 20}
MEMBER_COUNTS = {"product": 12, "location": 4, "customer": 3, "distr_channel": 2}
HIERARCHIES = dict(
    zip(["product_dim", "location_dim", "customer_dim", "channel_dim"], MEMBER_COUNTS)
)

_LINE_BREAKS = ["line\nbreak", "crlf\r\nbreak", "lone\rreturn"]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a, "b"',
    *_LINE_BREAKS,
    "back\\slash",
    "#1",
    "é新😀",
    "￮",
]

_FIRST_DAY = dt.date(2024, 2, 20)
_NUMBERS = [0.0, 1.0, 2.0, 2.0, 5.0, 5.0, 7.5, 10.0, 1 / 3, 100000.0, 123456.785]
_NEGATIVES = [-2.675, -0.001, -1234567.125]
_CATEGORICAL_VALUES = {
    "status": ["Active", "Active", " ACTIVE ", "Suspended"],
    "period_type": ["Active", "Blocked", "blocked ", "End-of-life", " END-OF-LIFE"],
    "segment_name": ["steady"] * 6 + ["STEADY "] * 3 + ["😀", "￮"],
    "assortment_type": ["new", "old"],
}
_BAD_DATES = ["", "  ", "tbd", "31-Feb-24", "7/Mar/24", "2024-03-07"]
_BAD_DATES += ["7-March-24", "7-Mar-2024", "0-Mar-24", "7-Mar-24\n"]
_BAD_TIMESTAMPS = ["", " ", "30FEB2024:00:00:00", "07MAR2024:24:00:00"]
_BAD_TIMESTAMPS += ["7MAR2024:02:15:09", "07MAR2024", "07XXX2024:02:15:09"]


class _Generator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def member(self, dimension: str) -> int:
        """Return a member id skewed towards the first few; occasionally unknown or beyond double precision."""
        cardinality = MEMBER_COUNTS[dimension]
        return self.random.choices(
            [0, 1, self.random.randrange(cardinality + 1), 2**53 + 1], [20, 8, 7, 0.5]
        )[0]

    def day(self) -> dt.date:
        range_days = self.random.choices([25, 200, 700], [14, 5, 1])[0]
        return _FIRST_DAY + dt.timedelta(
            self.random.randrange(range_days) - range_days // 4
        )

    def text_of(
        self, value: dt.date, date_format: str, invalid_values: list[str]
    ) -> str:
        text = value.strftime(date_format)
        return self.random.choice(
            [
                text,
                text,
                text.upper(),
                f" {text.lower()} ",
                self.random.choice(invalid_values),
            ]
        )

    def value(self, field: pa.Field, row: dict) -> object:
        name, choice = field.name, self.random.choice
        if self.random.random() < 0.05:
            return None
        if name in _CATEGORICAL_VALUES:
            return choice(_CATEGORICAL_VALUES[name])
        if pa.types.is_int64(field.type):
            return self.identifier(name)
        if pa.types.is_int32(field.type):
            return choice([0, 0, 0, 1, 2])
        if pa.types.is_floating(field.type):
            return choice(_NEGATIVES if self.random.random() < 0.06 else _NUMBERS)
        if name.endswith("_dt"):
            return self.date_value(field, row)
        if name.endswith("_dttm"):
            timestamp = dt.datetime.combine(self.day(), dt.time(2, 30))
            if pa.types.is_timestamp(field.type):
                return choice(
                    [
                        timestamp,
                        dt.datetime(2024, 3, 10, 2, 30),
                        dt.datetime(2024, 4, 1),
                    ]
                )
            sentinel = dt.datetime(5999 if name == "close_dttm" else 1960, 1, 1)
            return self.text_of(
                choice([timestamp, sentinel]), "%d%b%Y:%H:%M:%S", _BAD_TIMESTAMPS
            )
        return choice(EDGE_CASE_TEXTS)

    def identifier(self, name: str) -> int | None:
        dimension = next(
            (dimension for dimension in MEMBER_COUNTS if dimension in name), None
        )
        level_match = re.search(r"_lvl_id(\d)", name)
        if dimension is None:
            return self.random.randrange(4)
        if name.endswith("_lvl_id"):
            return self.random.choice(
                [None, None, 100, 100, 101, 500, self.member(dimension)]
            )
        if level_match and (dimension == "product" or int(level_match[1]) < 6):
            return 100 * int(level_match[1]) + self.random.choice([0, 0, 0, 1, 2])
        return (
            self.random.randrange(MEMBER_COUNTS[dimension] + 2)
            if "successor" in name
            else self.member(dimension)
        )

    def date_value(self, field: pa.Field, row: dict) -> object:
        day = self.day()
        if pa.types.is_string(field.type):
            return self.text_of(
                day, self.random.choice(["%d-%b-%y", f"{day.day}-%b-%y"]), _BAD_DATES
            )
        if "end" not in field.name:
            return day
        start = next(
            (value for value in row.values() if isinstance(value, dt.date)), day
        )
        end = start + dt.timedelta(self.random.choice([-3, 0, 0, 1, 2, 6, 6, 30, 130]))
        return (
            end
            if "product_lvl_id6" in row
            else self.random.choices([end, dt.date(5999, 1, 1)], [30, 1])[0]
        )

    def row(self, schema: pa.Schema) -> dict:
        row: dict = {}
        for field in schema:
            row[field.name] = self.value(field, row)
        return row

    def parameters(self) -> list[dict]:
        choice = self.random.choice
        tables = ["sell_out", "stock"] * 4
        tables += [
            "prices",
            "promos",
            "assort_matrix",
            "customer_dim",
            "location_dim",
            "Stock",
            None,
        ]
        parameter_values = {
            "column": [
                "stock_qty",
                "cost",
                "delete_flg",
                "product_id",
                "status",
                "nothing",
            ],
            "threshold": ["0", "1", "2", "-0.5", "60", "3.5", "1e3", " 2", None],
            "other_table": tables,
        }
        check_names = [
            "val_range",
            "cross_consistency",
            "time_cross_consistency",
        ] * 4 + ["freshness", None]
        rows = []
        for check_id in range(30):
            check = {
                "check_id": check_id // 2,
                "check_name": choice(check_names),
                "client": choice(["a/b", "A b", "", None]),
            }
            check["input_table"] = choice(tables)
            for name, options in parameter_values.items():
                row_count = self.random.choices([0, 1, 2], [1, 18, 1])[0]
                rows += [
                    {**check, "var_name": name, "var_value": choice(options)}
                    for _ in range(row_count)
                ]
        return rows


def write_messy_warehouse(output_dir: Path, schemas_from: Path, seed: int = 7) -> None:
    """Write all fourteen tables to ``output_dir``, using the schemas of the warehouse at ``schemas_from``."""
    generator = _Generator(seed)
    for name in [*ROWS, *HIERARCHIES, "dq_parameters", *MARKET_LIFE_ROWS]:
        schema = pq.read_schema(schemas_from / f"{name}.parquet").remove_metadata()
        if name in HIERARCHIES:
            rows = [
                generator.row(schema) | {schema.names[0]: member_id}
                for member_id in range(MEMBER_COUNTS[HIERARCHIES[name]])
            ]
        else:
            row_count = (ROWS | MARKET_LIFE_ROWS).get(name)
            rows = (
                [generator.row(schema) for _ in range(row_count)]
                if row_count
                else generator.parameters()
            )
            if name == "product_life":
                rows[::2] = [
                    row
                    | {
                        "product_id": generator.random.randrange(
                            MEMBER_COUNTS["product"]
                        )
                    }
                    for row in rows[::2]
                ]
                rows[16:] = [row | {"product_successor_id": None} for row in rows[16:]]
            if name in MARKET_LIFE_ROWS:
                wildcard_scope = dict.fromkeys(
                    field for field in schema.names if field.endswith("_lvl_id")
                )
                successor_column = name.replace("life", "successor_id")
                rows[:6] = [
                    row | wildcard_scope | {successor_column: i % 3}
                    for i, row in enumerate(rows[:6])
                ]
            rows += generator.random.choices(rows, k=len(rows) // 10)
            if name == "product_life":
                end_of_life = {
                    "period_type": "End-of-life",
                    "period_start_dt": _FIRST_DAY + dt.timedelta(9),
                }
                rows += [
                    end_of_life
                    | {"product_id": product_id, "product_successor_id": product_id + 3}
                    for product_id in (2, 5, 7)
                ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
