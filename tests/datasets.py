"""Test dataset builders. All names, contact details and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOOKUP_TABLES = ("provinces", "province_aliases", "quality_rules")
TABLES = (
    *LOOKUP_TABLES,
    "sales_raw",
    "sales_feed",
    "sales_export_lines",
    "sales_trusted",
    "crm_customers",
    "sales_corrections",
    "review_labels",
    "lineitem",
    "orders",
    "customer",
)
HOT_KEY_ROWS = 4500
FIRST_ID = 1_000_000
NOON = datetime(2024, 6, 3, 12)

NO_BREAK, IDEOGRAPHIC, ZERO_WIDTH, NEXT_LINE, BOM = map(
    chr, (0xA0, 0x3000, 0x200B, 0x85, 0xFEFF)
)

VALID_SALE = {
    "order_id": "ORD1",
    "customer_id": "CUST00000002",
    "customer_name": "Ann Lee",
    "email": "ann@shop.test",
    "phone": "+1-416-555-0100",
    "province": "Ontario",
    "category": "Audio",
    "product_name": "Speaker",
    "quantity": "2",
    "unit_price": "10.00",
    "discount_pct": "0",
    "order_date": "2024-01-10",
    "ship_date": "2024-01-12",
    "status": "Completed",
    "sales_rep": "REP001",
    "revenue": "20.00",
}

EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-3.5",
    " 4 ",
    "\t4\n",
    "+4",
    "004",
    "4.",
    ".5",
    "0.5",
    "40e-1",
    "1E1",
    "1e",
    "e1",
    "5 units",
    "x5",
    "$9.50",
    "9,50",
    "9d",
    "9f",
    "0x10",
    "10%",
    "NaN",
    "Infinity",
    "-",
    ".",
    "--1",
    "1.2.3",
    "1-2",
    "１２",
    f"{NO_BREAK}4",
    "100",
    "100.5",
    "101",
    "2.1234",
]
EDGE_CASE_DATES = [
    "2024-07-01",
    "2024-07-02",
    "2024-02-29",
    "2023-02-29",
    "2023-2-3",
    "20230203",
    "03/02/2023",
    "2023-02",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    " 2024-01-10",
    "2024-01-10\n",
    "2024-01-10T00:00",
    "asap",
    "2024-13-01",
]
EDGE_CASE_VALUES = {
    "order_id": ["ord1", "ORD1 "],
    "customer_id": [
        "CUST99001",
        "CUST90000",
        "CUST99001\n",
        "CUST990011",
        "cust99001",
        "x",
    ],
    "customer_name": [
        "\tAnn",
        f"Ann{NO_BREAK}",
        f"{IDEOGRAPHIC}Ann{NEXT_LINE}",
        f"Ann{ZERO_WIDTH}",
        "\n",
        "🍁",
        'Ann "Jo" Lee',
        "Lee, Ann",
        "Ann  Lee",
    ],
    "email": [
        "plain",
        "ann@",
        "@shop.test",
        "ann@shop",
        "ann@.com",
        "ann@ shop.test",
        "A@@SHOP.TEST",
        "ann@q.test",
        " ANN@shop.test ",
        "ann@shop.test\n",
        "ÄNN@shop.test",
        "\t",
        "a@🍁.bc",
        "@@..xy",
        "a@bc.d",
        "a\n@b\n.c\n",
    ],
    "phone": [f"+1-416-555-0100{NO_BREAK}", "416-555-0100", "n/a"],
    "province": [
        "ON",
        " ON ",
        "Alta.",
        "on",
        "Atlantis",
        f"{IDEOGRAPHIC}Quebec",
        "Québec",
        "yukon",
        "Que" + chr(0x301) + "bec",
        "Yu🍁🍁n",
        "Yuk",
        "ONTARIOOO",
    ],
    "product_name": [
        "a\\",
        'a\\"b',
        "a\r\nb",
        "a\rb",
        "\r",
        '"',
        '""',
        ",",
        "#x",
        "x" * 20_000,
    ],
    "quantity": EDGE_CASE_NUMBERS,
    "unit_price": [
        *EDGE_CASE_NUMBERS,
        "2000",
        "1999.99",
        "99999",
        "9999999",
        "999999999",
    ],
    "discount_pct": EDGE_CASE_NUMBERS,
    "order_date": EDGE_CASE_DATES,
    "ship_date": [*EDGE_CASE_DATES, "2024-01-10", "2024-01-09"],
    "status": ["NaN", "completed"],
    "sales_rep": ["rep001"],
    "revenue": [*EDGE_CASE_NUMBERS, "20.01", "19.99", "20.011", "20.02"],
}
EDGE_CASE_LINES = [
    "",
    "\r",
    BOM,
    BOM + BOM,
    "\r\r",
    " ",
    ",",
    '"',
    '""',
    '"""',
    '""""',
    '"a"b,c',
    'a"b,c',
    '"a,b","c""d",e',
    ' "a,b"',
    '"a" ,b',
    '"a\\",b',
    '"NULL",N/A,#N/A N/A,none, NA',
    'a,"',
    "," * 15,
    "," * 16,
    '"a"' + "," * 15,
    '"a"' + "," * 16,
    "ORD9,CUST9,   ,x@shop.test",
    ",".join(VALID_SALE) + "\r",
    ",".join(VALID_SALE) + ",",
    '"' + 'x""' * 20_000 + '",y',
]


def make_edge_case_sales() -> list[dict]:
    """Build one sale per edge-case value, plus duplicates and a hot key covering most rows."""
    order_ids = (f"ODD{number}" for number in count())
    sales = [
        {**VALID_SALE, "order_id": next(order_ids), column: value}
        for column in VALID_SALE
        for value in [None, "", "  ", *EDGE_CASE_VALUES.get(column, [])]
    ]
    for overrides in (
        [{}, {}, {}],
        [{"unit_price": "9.50"}, {"unit_price": "9.500"}],
        [{"unit_price": "0"}, {"unit_price": "-0"}],
        [{"unit_price": "TBD"}, {"unit_price": None}],
        [
            {"quantity": "5"},
            {"quantity": "5 units"},
            {"quantity": "5 units", "status": None},
        ],
        [{"ship_date": "2024-01-01"}, {}],
        [{"customer_id": None}, {"customer_id": None}, {"customer_id": ""}],
    ):
        order_id = next(order_ids)
        sales += [
            {**VALID_SALE, "order_id": order_id, **override} for override in overrides
        ]
    sales += [dict.fromkeys(VALID_SALE)] * 3
    variations = [
        {},
        {},
        {"status": "Pending"},
        {"ship_date": "2023-01-01"},
        {"email": None},
    ]
    sales += [{**VALID_SALE, **variations[n % 5]} for n in range(HOT_KEY_ROWS)]
    sales += [{**VALID_SALE, "quantity": "3"}] * 2
    random.Random(1).shuffle(sales)
    return sales


def make_fuzzed_sales(num_rows: int, seed: int) -> list[dict]:
    """Build sales with random edge-case values, using few order IDs so that keys often collide."""
    rng = random.Random(seed)

    def fuzz_value(column: str, default: str) -> str | None:
        edge_cases = [
            None,
            "",
            " ",
            *(v for v in EDGE_CASE_VALUES.get(column, []) if len(v) < 100),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    templates = (
        {**VALID_SALE, "order_id": f"MIX{rng.randrange(num_rows // 4)}"}
        for _ in range(num_rows)
    )
    return [
        {column: fuzz_value(column, default) for column, default in row.items()}
        for row in templates
    ]


def write_edge_case_dataset(source: str, target: Path) -> str:
    """Copy a dataset, adding edge-case rows and hot keys and randomizing the row order."""
    extra_rows = _make_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        permutation = random.Random(2).sample(range(len(table)), len(table))
        pq.write_table(table.take(permutation), target / f"{name}.parquet")
    return str(target)


def write_empty_dataset(source: str, target: Path) -> str:
    """Copy a dataset, leaving every table empty except the lookup tables."""
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table if name in LOOKUP_TABLES else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    return str(target)


def _make_edge_case_rows() -> dict[str, list[dict]]:
    sales = make_edge_case_sales()
    raw_sales = _assign_ids("row_id", [*sales, *make_fuzzed_sales(1500, seed=4)])
    exported_sales = [*make_fuzzed_sales(800, seed=5), *[VALID_SALE] * HOT_KEY_ROWS]
    lines = [
        *EDGE_CASE_LINES,
        *(",".join(value or "" for value in row.values()) for row in exported_sales),
    ]
    return {
        "sales_raw": raw_sales,
        "sales_feed": _make_edge_case_messages(
            [*sales, *make_fuzzed_sales(1500, seed=6)]
        ),
        "sales_export_lines": _assign_ids(
            "line_id",
            [
                {"file_name": "odd.csv", "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(lines, start=1)
            ],
        ),
        "sales_trusted": _make_edge_case_trusted_sales(),
        "crm_customers": _make_edge_case_customers(),
        "sales_corrections": _make_edge_case_corrections(raw_sales),
        "quality_rules": _make_edge_case_rules(),
        "province_aliases": [
            {"spelling": "Yukon", "province": "Nunavut", "in_audit": True}
        ],
        **_make_edge_case_order_lines(),
    }


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [
        {id_column: row_id, **row} for row_id, row in enumerate(rows, start=FIRST_ID)
    ]


def _make_edge_case_messages(sales: list[dict]) -> list[dict]:
    day = timedelta(hours=24)
    sent_times = [
        None,
        NOON,
        NOON,
        NOON - day,
        NOON - day - timedelta(microseconds=1),
        NOON + day,
    ]
    timestamped_sales = [
        {**sale, "received_at": NOON, "sent_at": sent_times[n % len(sent_times)]}
        for n, sale in enumerate(sales)
    ]
    messages = _assign_ids("message_id", timestamped_sales)
    return [*messages, *messages[::7], *[messages[5]] * HOT_KEY_ROWS]


def _make_edge_case_trusted_sales() -> list[dict]:
    base_sale = {
        **VALID_SALE,
        "order_date": date(987, 6, 5),
        "ship_date": date(2024, 2, 29),
    }
    numeric_cases = [
        (1, "10.10", 5),
        (-1, "10.10", 5),
        (3, "-0.05", 150),
        (0, "0.00", 0),
        (2**31 - 1, "99999999.99", -(2**31)),
    ]
    rows = [
        {
            **base_sale,
            "quantity": quantity,
            "unit_price": Decimal(price),
            "discount_pct": discount,
        }
        for quantity, price, discount in numeric_cases
    ]
    return _assign_ids("sale_id", rows)


def _make_edge_case_customers() -> list[dict]:
    chain_ids = random.Random(3).sample(range(40), 40)
    linked = [
        {
            "customer_id": f"CHAIN{chain_id}",
            "email": (
                f" Link{index // 2}@shop.test"
                if index % 2
                else f"link{index // 2}@shop.test"
            ),
            "phone": f"+1-999-555-{(index + 1) // 2:04d}",
        }
        for index, chain_id in enumerate(chain_ids)
    ]
    hot_key_rows = [
        {"customer_id": f"FILL{n}", "email": "none@shop.test"}
        for n in range(HOT_KEY_ROWS)
    ]
    unlinked = [
        {"customer_id": key, "email": "n/a", "phone": ""} for key in ("", "é", "🍁")
    ]
    known_at_noon = [{"customer_id": "x"}]
    rows = [*linked, *hot_key_rows, *unlinked, *known_at_noon]
    return _assign_ids("record_id", [{**row, "updated_at": NOON} for row in rows])


def _make_edge_case_corrections(raw_sales: list[dict]) -> list[dict]:
    later = NOON + timedelta(minutes=1)
    edits = [
        [("unit_price", "5.00", later), ("unit_price", "-1", NOON)],
        [("unit_price", "5.00", NOON), ("unit_price", "-1", NOON)],
        [("unit_price", None, NOON), ("email", "new@shop.test", NOON)],
        [("UNIT_PRICE", "5.00", NOON), ("row_id", "1", NOON)],
        [("order_date", "2030-01-01", NOON)],
    ]
    nonpositive_price_ids = [
        row["row_id"] for row in raw_sales if row["unit_price"] in ("0", "-0", "-3.5")
    ]
    rng = random.Random(7)
    random_edits = [
        (rng.choice(raw_sales[-1500:])["row_id"], [(*cell, rng.choice([NOON, later]))])
        for sale in make_fuzzed_sales(400, seed=8)
        for cell in sale.items()
    ]
    rows = [
        {
            "row_id": row_id,
            "column_name": column,
            "new_value": value,
            "corrected_at": corrected_at,
        }
        for row_id, row_edits in [
            *zip(nonpositive_price_ids, edits),
            (-1, edits[0]),
            *random_edits,
        ]
        for column, value, corrected_at in row_edits
    ]
    return _assign_ids("correction_id", rows)


def _make_edge_case_rules() -> list[dict]:
    rules = [
        {"kind": "pattern", "regex": "[unclosed"},
        {"kind": "pattern", "regex": "a)(b"},
        {"kind": "pattern", "regex": "Completed|Pend"},
        {"kind": "pattern", "regex": ""},
        {"kind": "one_of", "allowed": []},
        {"kind": "one_of", "allowed": ["Completed", None]},
        {"kind": "one_of"},
        {"kind": "range"},
        {
            "kind": "range",
            "column_name": "quantity",
            "min_value": 5.0,
            "max_value": 1.0,
        },
        {"kind": "unique"},
        {"kind": "Required"},
        {"kind": "required", "column_name": "STATUS"},
        {"kind": "required", "column_name": "row_id"},
        {"kind": "unheard_of", "enabled": False},
    ]
    defaults = {
        "code": "ODD",
        "column_name": "status",
        "severity": "INFO",
        "enabled": True,
    }
    return _assign_ids("rule_id", [{**defaults, **rule} for rule in rules])


def _make_edge_case_order_lines() -> dict[str, list[dict]]:
    nan = float("nan")
    orders = [
        {"o_custkey": key, "o_orderdate": NOON} for key in [None, *[-5] * HOT_KEY_ROWS]
    ]
    base_line = {
        "l_quantity": 1.0,
        "l_extendedprice": 1.0,
        "l_discount": 1.0,
        "l_shipdate": NOON,
    }
    overrides = [
        {"l_quantity": nan},
        {"l_extendedprice": nan},
        {"l_discount": nan},
        {"l_discount": 1.01},
        {"l_extendedprice": 0.0},
        {"l_shipdate": None},
        {"l_shipdate": NOON - timedelta(hours=1)},
        {"l_shipdate": NOON - timedelta(hours=13)},
        {"l_orderkey": -1},
        *[
            {"l_orderkey": FIRST_ID + 1, "l_linenumber": n % 3}
            for n in range(HOT_KEY_ROWS)
        ],
    ]
    lines = [
        {"l_orderkey": FIRST_ID, **base_line, **override} for override in overrides
    ]
    return {"orders": _assign_ids("o_orderkey", orders), "lineitem": lines}
