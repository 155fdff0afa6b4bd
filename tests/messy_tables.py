"""Small input tables with many ties, nulls, duplicates and edge-case strings.

All names, addresses and corrupted values are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pricewatch.sources.schemas import FEED_COLUMN_MAPPING

NBSP = "\N{NO-BREAK SPACE}"
DAYS = [
    date(2025, 2, 20) + timedelta(days=n) for n in range(24) if n not in (5, 11, 12)
]
RUN_DATE = date(2025, 3, 14)

LISTINGS = [f"L{n}" for n in range(40)] + ["007", "7", "L1 ", "l1", "", NBSP]
SELLERS = [
    "Shop",
    "shop",
    "Loja Ação",
    "\N{FULLWIDTH TILDE}",
    "\N{SHOPPING TROLLEY}",
    "",
    "Ana",
]
PRODUCT_CODES = ["1", "01", "2", "3", "953.0", "4", ""]
PRODUCTS = [
    "Kettle",
    'Fan 12", "Pro"; 1,5 L',
    "  padded  ",
    "two\r\nlines\rand\nmore \\",
    "",
    "#1 <b>&</b> \x07",
    "=1+1",
    "(RESTRITOS) Drill",
    "(RESTRITOS)(NÃO MONITORADO) Saw",
    "(restritos) Drill",
    " (RESTRITOS) Drill",
    "(NÃO MONITORADO) Iron",
    "(NA\N{COMBINING TILDE}O MONITORADO) Iron",
]
SELLER_GROUPS = [
    "Ana-Rui",
    "Ana-Eva",
    "Ana -Rui",
    f"\tAna{NBSP}- Rui",
    "Aná-Rui-Sul",
    "Anna-Rui",
    "A/B-Eva",
    "A B-Eva",
    "C&D <SP>-",
    "50% off: #1?-Eva",
    "-Rui",
    " -Rui",
    "-",
    "Solo",
    "",
    "ã" * 150 + "-Eva",
]
CLIENTS = ["Ana", "Aná", "A/B", "A B", "C&D <SP>", "", "Solo"]
URLS = [
    "https://www.One.example/a?b=1&c=2",
    "HTTP://WWW.ONE.EXAMPLE:8080",
    "two.example#top",
    "www.www.two.example/",
    " https://three.example",
    "https://",
    "",
]
BAD_DATES = [
    "2025-03-14",
    "14/03/2025 00:00",
    " 14/03/2025",
    "14/03/2025\n",
    "31/02/2025",
    "1/1/25",
    "",
]
PRICES = [
    "0.00",
    "-5.00",
    "20.00",
    "80.00",
    "89.99",
    "90.00",
    "90.00",
    "100.00",
    "110.00",
    "900.00",
]
REPORT_FILE_NAMES = [
    "Ana.xlsx",
    "ana.XLSX",
    "Aná.xlsx",
    "C&D_<SP>.xlsx",
    "no_dot",
    "a.b.xlsx",
    "lone.xlsx",
]
BANNERS = [
    "Cliente: Ana",
    f"Cliente:{NBSP}C&D <SP>\t",
    "Cliente: Cliente: $1 {0}",
    "CLIENTE: Ana",
    "Cliente:  ",
    "Representante: Rui ",
]
OTHER_LINES = [
    "",
    f" \t{NBSP}",
    "-" * 64,
    "-" * 63,
    "ACME LTDA",
    " ACME LTDA",
    "Página: 2",
    "Período: 01/03/2025 a 31/03/2025",
    "Cenário Contábil: Fiscal",
    "Data       Histórico",
    f"    ref. março{NBSP}",
    "  01/03/2025 indented\x85",
    "\x0c9/9/9 ORI MTZ COM 1,00 2,00 late amounts",
]


def generate_messy_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "listing_snapshots": rng.with_repeats(_history(rng)),
        "restricted_snapshots": rng.with_repeats(_history(rng)),
        "listing_exports": [_generate_export_row(rng, row_id) for row_id in range(400)],
        "violation_state": rng.with_repeats(
            [_generate_state_row(rng) for _ in range(60)]
        ),
        "restricted_state": rng.with_repeats(
            [_generate_state_row(rng) for _ in range(60)]
        ),
        "excluded_listings": [
            {"listing_id": i} for i in ("L2", "L2", "L3 ", "007", "", "X", None)
        ],
        "price_list": rng.with_repeats(
            [_generate_price_version(rng) for _ in range(30)]
        ),
        "notice_recipients": [_generate_recipient(rng, index) for index in range(40)],
        "report_cells": [
            {"file_name": name, "row_no": row_no, "cell_text": rng.or_null(BANNERS)}
            for name in REPORT_FILE_NAMES
            for row_no in rng.sample(range(1, 11), 8)
        ],
        "notice_log": rng.with_repeats(
            [_generate_send_attempt(rng, notice_id) for notice_id in range(200)]
        ),
        "ledger_lines": [
            {"file_name": name, "line_no": line_no, "line": generate_ledger_line(rng)}
            for name in ("a.txt", "B.txt", "ç/d.txt")
            for line_no in rng.sample(range(1, 200_000), 300)
        ],
        "ledger_files": _generate_ledger_files(rng),
    }


def generate_ledger_line(rng):
    """Generate a random ledger line, usually the first line of an entry."""
    if rng.random() < 0.3:
        return rng.choice(OTHER_LINES)
    amounts = ["0,00", "10,00"] * 12 + [
        "1.234,56",
        "15,9",
        "7",
        "3,",
        "2,675",
        "-30,00",
        "9" * 20,
    ]
    field_choices = [
        ["14/02/2025", "01/03/2025"] * 5 + ["15/03/2025", "31/02/2025", "12/03/2025X"],
        ["Compra de peças", "Venda"] * 4
        + ["", "NF de 01/02/2025", "\N{SHOPPING TROLLEY} 12"],
        [
            "1/1/1",
            "1/1/2",
            "2/1/01",
            "3/1/0",
            f"{rng.randrange(99)}/1/1",
            "4/1/" + "9" * 30,
            "",
        ],
        ["APB MTZ COM"] * 8 + ["APB FIL ADM x", "APB MTZ", "APB MTZ U1", "APB 101 01"],
        amounts,
        amounts,
        ["1.1 Caixa", "1.1\tCaixa ", f"2.1{NBSP}Bancos", ""],
    ]
    separator = rng.choice([" ", "   ", "\t", NBSP])
    return separator.join(filter(None, map(rng.choice, field_choices)))


class _RandomDataGenerator(random.Random):
    def or_null(self, values):
        return None if self.random() < 0.08 else self.choice(values)

    def usually(self, default, alternatives):
        return default if self.random() < 0.75 else self.or_null(alternatives)

    def day_text(self, day):
        text = self.choice([f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"])
        return text if self.random() < 0.93 else self.or_null(BAD_DATES)

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def _history(rng):
    rows = []
    for listing_id in [*LISTINGS, None]:
        start = rng.randrange(len(DAYS))
        days = rng.choice([DAYS, DAYS[start:], DAYS[start : start + 2]])
        base_listing = _generate_base_listing(rng, listing_id)
        rows += [
            _generate_snapshot_row(rng, base_listing, day)
            for day in days
            for _ in range(rng.choice([0, 1, 1, 2]))
        ]
    return rows


def _generate_base_listing(rng, listing_id):
    return {
        "listing_id": listing_id,
        "product_code": rng.choice(PRODUCT_CODES[:2]),
        "product": rng.choice([*PRODUCTS, "(RESTRITOS) Drill", "(RESTRITOS) Drill"]),
        "price": rng.choice(PRICES),
        "url": rng.choice(URLS),
        "seller": rng.choice(SELLERS),
        "seller_group": rng.choice(SELLER_GROUPS),
    }


def _generate_snapshot_row(rng, base_listing, day):
    amounts = {
        "price": rng.usually(base_listing["price"], PRICES),
        "suggested_price": rng.usually("100.00", ["0.00", "90.00", "120.00"]),
        "price_diff": rng.usually("-10", ["-2.675", "-0.004", "-10.5", "0", "3.25"]),
    }
    return {
        "listing_id": base_listing["listing_id"],
        "snapshot_date": rng.day_text(day),
        "product_code": rng.usually(base_listing["product_code"], PRODUCT_CODES),
        "product": rng.usually(base_listing["product"], PRODUCTS),
        "url": rng.usually(base_listing["url"], URLS),
        "seller": rng.usually(base_listing["seller"], SELLERS),
        "seller_group": rng.usually(
            base_listing["seller_group"], [*SELLER_GROUPS, None, None]
        ),
    } | {name: text and Decimal(text) for name, text in amounts.items()}


def _generate_export_row(rng, row_id):
    export_date = date(2025, 3, rng.choice([13, 14, 15, 17]))
    day = export_date if rng.random() < 0.8 else rng.choice(DAYS)
    row = _generate_snapshot_row(
        rng, _generate_base_listing(rng, rng.or_null(LISTINGS)), day
    )
    edge_values = [
        float("nan"),
        float("inf"),
        -1.005,
        2.675,
        89.995,
        1e18,
        1e13,
        0.1 + 0.2,
        4e-7,
    ]
    for name in ("price", "suggested_price", "price_diff"):
        row[name] = rng.usually(row[name] and float(row[name]) or 0.0, edge_values)
    received_at = datetime(2025, 3, 17, rng.choice([6, 9, 9, 9]))
    metadata = {
        "row_id": row_id,
        "export_date": export_date,
        "received_at": received_at,
    }
    return metadata | {FEED_COLUMN_MAPPING[name]: value for name, value in row.items()}


def _generate_state_row(rng):
    return {
        "listing_id": rng.or_null(LISTINGS),
        "first_violation_date": rng.day_text(rng.choice(DAYS[-5:])),
        "violation_days": rng.or_null([-1, 0, 1, 2, 3, 40]),
    }


def _generate_price_version(rng):
    return {
        "product_code": rng.or_null(PRODUCT_CODES[:4]),
        "valid_from": rng.or_null([DAYS[2], DAYS[9], RUN_DATE, date(2025, 4, 1)]),
        "list_price": rng.or_null([Decimal(80), Decimal(100), None]),
        "is_restricted": rng.or_null([True, False, None]),
    }


def _generate_recipient(rng, index):
    folder = rng.choice(["", "out/", "C:\\out\\", "a\\b/", "a/b\\"])
    file_name = rng.or_null(
        [*REPORT_FILE_NAMES[:1], *REPORT_FILE_NAMES[2:6], "LONE.xlsx", "gone.xlsx", ""]
    )
    cc_lists = [
        [],
        ["x@example.com"],
        [" y@example.com", None, "", NBSP, " y@example.com"],
    ]
    return {
        "address": f"r{index}@example.com",
        "attachment_path": None if file_name is None else folder + file_name,
        "cc": rng.or_null(cc_lists),
    }


def _generate_send_attempt(rng, notice_id):
    day = rng.choice([*DAYS, *[RUN_DATE] * 8])
    return {
        "notice_id": notice_id,
        "address": f"r{rng.randrange(45)}@example.com",
        "client": rng.or_null(CLIENTS),
        "sent_at": datetime(day.year, day.month, day.day, rng.choice([0, 12, 23]), 30),
        "outcome": rng.choice(["sent", "sent", "failed", "skipped", "Sent"]),
    }


def _generate_ledger_files(rng):
    files = {"empty.txt": b"", "header only.txt": b"ACME\r\n", "blank.txt": b"\r\r\n\n"}
    for name in (
        "a (2).txt",
        "_hidden",
        ".dot",
        "a+b%20c.txt",
        "razão:1/2.txt",
        "plain.gz",
    ):
        text = "".join(
            generate_ledger_line(rng) + rng.choice(["\r\n", "\n", "\r"])
            for _ in range(60)
        )
        files[name] = (text + rng.choice(["", "no line end"])).encode(
            "latin-1", "replace"
        )
    files["a*.txt"], files["ab.txt"] = b"\xef\xbb\xbf", b"one line"
    files["ã" * 42 + ".txt"] = (
        b"\xef\xbb\xbf01/03/2025 Venda 1/1/1 A B C 1,50 0,00 Caixa"
    )
    files["same bytes.txt"] = files["plain.gz"]
    return [
        {"file_name": name, "file_bytes": content} for name, content in files.items()
    ]
