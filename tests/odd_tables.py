"""Generate small synthetic tables with the edge cases that the schemas allow.

The data includes nulls in any optional field, dangling foreign keys, cycles in the
geographic hierarchy, duplicate rows, and deliberately malformed replies and API paths.
"""

import json
import random
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubeyard.model import MORE_CATEGORIES, STANDARD_LEVELS
from cubeyard.sources.schemas import SCHEMAS
from tests.support import make_timestamp, make_geo_unit

_ORDER_SCHEMAS = {
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
                 o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_quantity double, l_returnflag string, l_linestatus string,
                   l_shipdate timestamp_ntz""",
    "customer": "c_custkey bigint, c_nationkey int, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}
_EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Ação",
]
_MONTHS = [
    f"{year}{month:02d}" for year in (2022, 2023, 2024) for month in range(1, 13)
][6:]
_EDGE_CASE_PERIODS = [
    "2018",
    "2020",
    "2022",
    "2023",
    "201906",
    "202212",
    "202403",
    "202413",
    "20x4",
]
_LEVEL_NAMES = [
    "Brazil",
    "Region",
    "State",
    "State",
    "City",
    "City",
    "MetroRegion",
    "state",
    "",
]
_VALUE_TEXTS = [
    "1.50",
    "1.5",
    " 12 ",
    "-0.5",
    "+.5",
    "1e3",
    "7.",
    "1e30",
    "0.0000000005",
]
_PLACEHOLDERS = ["..", "-", "X", "1,5", "1d", "Inf", "NaN", "", "3\n", None]
_FAILED_BODIES = [
    *(
        "x P y",
        "x  P y",
        "Tabela 9: Tabela x",
        "Tabela  Tabela",
        "x V y",
        "<h1>Server Error</h1>",
    ),
    *(
        "",
        None,
        "null",
        "[1,2]",
        "[null]",
        '{"V":"1"}',
        '[{"V":"1"},',
        '[{"V":"1"}] x',
        "[{'V':'1'}]",
    ),
]
_PATH_PAIRS = [
    [
        "n1/all",
        "n3/3,8,03",
        "n6/all",
        "n6/in%20n3%203,8",
        "n6/in n6 1",
        "n3/in n6 1",
        "n99/1",
    ],
    ["n6/1,7,1", "n6/in n2 3", "n6/in n7 1,2", "n102/in n1 1"],
    [
        "p/all",
        "p/all",
        "p/last 3",
        "p/first%2002",
        "p/2018-2022,202403",
        "p/last 0",
        "p/2022-2018",
    ],
    ["v/allxp", "v/1", "v/3", "v/1,2,1"],
    ["c1/all", "c1/all", "c1/0,1", "c2/1,9"],
    ["f/c", "f/u", "h/n", "h/y"],
    ["d/m", "d/0", "d/v1%203", "d/s", "d/s/", "t/101"],
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write every table that the SQL cross-checks read. Requires an active Spark session."""
    write_tables(output_dir, _EdgeCaseTableGenerator(random.Random(seed)).build())


def write_tables(output_dir: Path, tables: dict[str, list]) -> None:
    """Write each table to Parquet with its declared schema. Requires an active Spark session.

    The ``more_cats`` column is dropped from ``cube_cells`` if it is entirely null.
    """
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL((SCHEMAS | _ORDER_SCHEMAS)[name]))
        arrow_table = pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
        if name == "cube_cells" and arrow_table[MORE_CATEGORIES].null_count == len(
            arrow_table
        ):
            arrow_table = arrow_table.drop_columns(MORE_CATEGORIES)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


class _EdgeCaseTableGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng
        self.pick = rng.choice
        self.units = self._units()
        self.axes = {
            101: [("c1", "Tipo", "0")],
            102: [],
            103: [("c1", "Tipo", "0"), ("c2", "tipo", "0"), ("c3", "Valor", "0")],
            200: [("c3", None, "2"), ("c1", "Tipo", "0"), ("c2", "Idade", None)],
            201: [("c2", "Idade", "0"), ("c9", "Sem total", None)],
            202: [("c2", "Idade", "0"), ("c2", "De novo", "0")],
            203: [None, ("c2", "Idade", "1")],
            204: None,
            205: [(None, "Sem código", "0")],
        }
        self.table_ids = [*self.axes, 999]

    def build(self) -> dict[str, list]:
        titles = [
            "Índice de PREÇOS",
            "precos e índice (100%)",
            "Preços  médios_2",
            "",
            None,
        ]
        levels = [None, [], ["n6", None, "n1", "n999", "n6"]]
        search_terms = [
            None,
            "",
            " ",
            "ÍNDICE",
            "pre",
            "de preços",
            "%",
            "_",
            "(1",
            "e",
            "nowhere",
            "médios_2",
        ]
        return {
            "geo_levels": list(STANDARD_LEVELS),
            "geo_units": self.units,
            "cube_catalog": [
                (table_id, titles[index % 5], None, self.pick(levels), axes)
                for index, (table_id, axes) in enumerate(self.axes.items())
            ],
            "cube_periods": [
                (table_id, period, self.pick([period, "twice", None]))
                for table_id in self.table_ids
                for period in self._some(self._periods(table_id), 0.9)
            ],
            "cube_variables": [
                self._variable(t, code) for t in self.table_ids for code in "1234"
            ],
            "cube_categories": [
                (*category_key, self.pick(_EDGE_CASE_NAMES))
                for category_key in self._some(
                    product(self.table_ids, ("c1", "c2", "c3"), "012"), 0.93
                )
            ],
            "cube_cells": [
                row for table_id in self.table_ids for row in self._cells(table_id)
            ],
            "survey_records": self._delivered_twice(
                [self._record(n) for n in range(400)]
            ),
            "slice_requests": [self._request(n) for n in range(700)],
            "saved_replies": self._delivered_twice(
                [self._reply(n) for n in range(250)]
            ),
            "saved_searches": [
                (n, make_timestamp(n), self._list(search_terms), None)
                for n in range(80)
            ],
            "nation": [
                (n, f"Nation {n}", self.pick([3, 3, 1, None])) for n in range(6)
            ],
            "customer": [
                (n, self.pick([*range(7), None]), self.pick(["A", None]))
                for n in range(20)
            ],
            "orders": [self._order(n) for n in range(300)],
            "lineitem": self._delivered_twice([self._line() for _ in range(600)]),
        }

    def _some(self, items, fraction: float) -> list:
        return [item for item in items if self.chance.random() < fraction]

    def _list(self, items: list, max_length: int = 2) -> list | None:
        length = self.pick([None, *range(max_length + 1)])
        return None if length is None else self.chance.choices(items, k=length)

    def _delivered_twice(self, rows: list) -> list:
        rows = rows + self._some(rows, 0.15)
        self.chance.shuffle(rows)
        return rows

    def _units(self) -> list:
        parents_by_unit = {
            "n1/1": [],
            "n2/3": ["n1/1"],
            "n3/3": ["n2/3", "n2/3"],
            "n3/8": ["n2/9"],
            "n7/1": ["n3/3", "n13/1"],
            "n13/1": ["n7/1"],
            "n6/1": ["n13/1", "n3/8"],
            "n6/3": ["n3/3", "n7/2", "n6/3"],
            "n6/7": ["n3/3", "n7/1"],
            "n6/007": ["n3/8"],
            "n6/10": ["n3/3", "n6/1"],
            "n102/1": ["n6/1", "n6/7"],
        }
        units = [
            make_geo_unit(key, *parents, name=self.pick(_EDGE_CASE_NAMES))
            for key, parents in parents_by_unit.items()
        ]
        return [
            *units,
            ("n6", "2", None, None),
            ("n6", "4", "Four", [None, ("n3", None), ("n3", "8")]),
        ]

    def _periods(self, table_id: int) -> list[str]:
        return {101: _MONTHS, 103: ["2012", "2022"]}.get(table_id, _EDGE_CASE_PERIODS)

    def _variable(self, table_id: int, code: str) -> tuple:
        digits = self.chance.choices([0, 1, 2, 9, 10, -1, None], k=2)
        flags = [
            table_id < 200 or self.pick([True, True, False, None]) for _ in range(2)
        ]
        return (table_id, code, self.pick(_EDGE_CASE_NAMES), *digits, *flags)

    def _cells(self, table_id: int) -> list:
        n_axes = len(self.axes.get(table_id) or [])
        category_codes = ["0", "1", "2"] + ([] if table_id < 200 else ["9", None])
        unused_axis_codes = [None] if table_id < 200 else [None, "0"]
        categories = [category_codes] * n_axes + [unused_axis_codes, [None], [None]][
            : 3 - n_axes
        ]
        geo_keys = [row[:2] for row in self.units] + [
            ("n6", "0"),
            ("n7", "2"),
            ("n2", "9"),
        ]
        if table_id not in (102, 200):
            geo_keys = [geo_key for geo_key in geo_keys if geo_key[0] != "n7"]
        variables = {101: "12", 102: "34", 103: "3"}.get(table_id, "125")
        cell_keys = product(geo_keys, self._periods(table_id), variables, *categories)
        return [
            (
                table_id,
                *geo_key,
                *rest,
                None,
                self._value(table_id),
                make_timestamp(self.pick([0, 24, 48])),
            )
            for geo_key, *rest in self._some(
                cell_keys, 0.98 if table_id < 200 else 0.5 / 3**n_axes
            )
        ]

    def _value(self, table_id: int) -> Decimal | None:
        if self.chance.random() < (0.02 if table_id == 101 else 0.25):
            text = self.pick([None, None, "0", "-2.5", "1.005", "-100", "5"])
            return text and Decimal(text)
        return Decimal(self.chance.randrange(1, 20000)) / 1000

    def _record(self, record_id: int) -> tuple:
        dates = [
            None,
            date(2022, 3, 1),
            date(2024, 9, 30),
            date(2024, 12, 31),
            date(2025, 1, 1),
        ]
        amounts = [
            None,
            Decimal("0"),
            Decimal("-3.25"),
            Decimal("999999999999.99"),
            Decimal("8.10"),
        ]
        return (
            record_id,
            self.pick([None, *range(30)]),
            self.pick(["1", "1", "1", "2", "3", "4", "7", "007", "0", None]),
            self.pick(dates),
            make_timestamp(self.pick([-1, -900, 0, 5])),
            *self.chance.choices(["1", "2", "0", "unknown", None], k=2),
            self.pick(amounts),
            self.pick([1.5, 20.0, 0.0, -1.0, float("nan"), float("inf"), None]),
        )

    def _request(self, request_id: int) -> dict:
        request = {"request_id": request_id, "requested_at": make_timestamp(request_id)}
        if request_id % 2:
            path_pairs = [
                f"t/{self.pick(self.table_ids)}",
                *map(self.pick, self._some(_PATH_PAIRS, 0.45)),
            ]
            self.chance.shuffle(path_pairs)
            return request | {
                "api_path": self.pick(["/"] * 30 + ["", "//"]) + "/".join(path_pairs)
            }
        geo_filters = [
            (self.pick([*_LEVEL_NAMES, None]), self._list(["1", "3", None]))
            for _ in range(3)
        ]
        return request | {
            "table_id": self.pick([*self.table_ids, None]),
            "variable_codes": self._list(["1", "3", "1", "allxp", None]),
            "period_mode": self.pick([None] * 12 + ["last", "first", "Last"]),
            "period_items": self._list(
                ["all", "all", "last", "2", "2022", "2018-2022"], 1
            ),
            "geo": self._list(_LEVEL_NAMES[:7] * 4 + ["state", None]),
            "geo_filter": self._list([*geo_filters, None], 1),
            "classific": self._list(["all", "c1", "c2"], self.pick([1, 1, 2])),
            "category": self._list([["0"], ["1", None, "2"], [], None], 1),
            "with_header": self.pick([True, False, None]),
            "out_format": self.pick([None, *range(6)]),
            "digits": self.pick(
                [None, "default", "max", "0", "2", "10", "Max", "", "1\n"]
            ),
        }

    def _reply(self, reply_id: int) -> tuple:
        records = [self._reply_record() for _ in range(self.chance.randrange(6))]
        header = {
            "V": self.pick(["Valor", "Valor", "Outro", None]),
            "D1N": self.pick(["Valor", "Nome"]),
        }
        body = json.dumps(
            [header, *records][self.pick([0, 1]) :], indent=self.pick([None, 1])
        )
        return (
            reply_id,
            self.pick([101, 102, 204, 999]),
            f"/t/{self.chance.randrange(25)}",
            make_timestamp(self.pick([0, 0.5, 24, 24, 25, 72])),
            self.pick([True, False, None]),
            body if self.chance.random() < 0.7 else self.pick(_FAILED_BODIES),
        )

    def _reply_record(self) -> dict:
        fields = {
            "NC": "6",
            "D1C": self.pick(["1", "1", "007", "5", None]),
            "D1N": self.pick([*_EDGE_CASE_NAMES, "Server Error", "12"]),
            "D2C": self.pick(["2022", "202212", None]),
            "D2N": self.pick(["2022", "twice"]),
            "D3C": self.pick(["1", "3", "3", None]),
            "D3N": self.pick(_EDGE_CASE_NAMES),
            "D4C": self.pick(["0", None]),
            "v": "9",
            "V": self.pick(_VALUE_TEXTS + _PLACEHOLDERS),
        }
        sampled_fields = self._some(fields.items(), 0.92)
        self.chance.shuffle(sampled_fields)
        return dict(sampled_fields) if self.chance.random() < 0.97 else {}

    def _order(self, order_key: int) -> tuple:
        return (
            order_key,
            self.pick([*range(22), None]),
            self.pick(["F", "F", "F", "f", "0", None]),
            self.pick([1.005, -2.675, 1234.5, float("nan"), float("-inf"), None]),
            self.pick([None, *(make_timestamp(-750 * month) for month in range(15))]),
            self.pick(["1-URGENT", "0", None]),
        )

    def _line(self) -> tuple:
        return (
            self.chance.randrange(310),
            self.pick([1.0, 2.25, -7.0, float("nan"), float("inf"), None]),
            self.pick(["R", "R", "r", "0", None]),
            self.pick(["F", "0", "unknown", "", None]),
            self.pick([None, *(make_timestamp(-9000 * year) for year in range(4))]),
        )
