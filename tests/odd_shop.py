"""Synthetic retail dataset that covers data quality edge cases.

The data is skewed: a third of the lines belong to one customer. It has nulls in every column, duplicate rows and
keys, padded, blank and non-ASCII strings, many tied values, and timestamps in daylight-saving transitions.
"""

import random
from datetime import datetime, timedelta
from functools import cache

from tests.support import make_invoice_line

RESELLER_ID = 7
CUSTOMER_IDS = [-3, 0, 2**40, *range(100, 230)]
# These two sort one way by code point and the other way in UTF-16.
WIDE_A, SMILEY = "\uff21", "\U0001f600"
STOCK_CODES = [
    *[f"{n:04d}" for n in range(45)],
    "0001 ",
    "\t0002",
    "00011",
    "ship",
    "SHIP",
    "",
    " ",
    WIDE_A,
    SMILEY,
]
BUNDLES = [
    ["0001", "0002", "0003"],
    ["0010", "0011"],
    ["0001", "00011"],
    ["0020", "0021", "0022", SMILEY],
]
COUNTRIES = ["United Kingdom"] * 6 + [
    "France",
    "France",
    "france",
    " France",
    "",
    "Côte d'Ivoire",
]
DESCRIPTIONS = [
    "Mug",
    " Mug\xa0",
    "mug",
    "\tTea, loose\u2003",
    "",
    "  ",
    "Crème",
    *[f"Card {n}" for n in range(12)],
]
DST_EDGE_TIMESTAMPS = [
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 10, 27, 1, 30),
    datetime(2024, 3, 30, 1, 45),
]
FEED_START = datetime(2025, 1, 1)
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
RECORD = "1,A,Mug,2,2024-01-02 03:04:05,1.5,17,France"


@cache
def odd_tables():
    """Return the generated rows of every input table, keyed by table name."""
    rng = random.Random(11)
    return {
        "invoice_lines": _generate_ledger(rng),
        "invoice_feed": _generate_feed(rng),
        "export_files": _generate_exports(),
        "rec_requests": _generate_requests(rng),
        "served_lists": _generate_served_lists(rng),
        "repeat_guesses": _generate_predictions(rng),
        "product_catalog": [
            {
                "stock_code": code,
                "product_name": _maybe_null(rng, "Thing"),
                "department": rng.choice([*"abc", None]),
            }
            for code in [*STOCK_CODES[2:30], "unsold"]
        ],
        "campaign_targets": [
            {"customer_id": target}
            for target in [RESELLER_ID, RESELLER_ID, None, 999, *CUSTOMER_IDS[:25]]
        ],
    }


def _maybe_null(rng, value, null_rate=0.03):
    return None if rng.random() < null_rate else value


def _random_customer_id(rng, other_ids=CUSTOMER_IDS):
    return RESELLER_ID if rng.random() < 1 / 3 else rng.choice(other_ids)


def _random_timestamp(rng, start, days):
    return start + timedelta(days=rng.randrange(days), hours=rng.choice([0, 0, 12, 23]))


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 15)
    return rng.sample(rows, len(rows))


def _generate_invoice_lines(rng, invoice_numbers, start, days, customer_ids):
    for number in invoice_numbers:
        invoice = {
            "invoice_no": rng.choice(["C", "c", " C", *[""] * 25]) + str(number),
            "customer_id": _random_customer_id(rng, customer_ids),
            "country": rng.choice(COUNTRIES),
        }
        invoice_ts = (
            _random_timestamp(rng, start, days)
            if rng.random() < 0.95
            else rng.choice(DST_EDGE_TIMESTAMPS)
        )
        bundle = [
            code for code in rng.choice([*BUNDLES, [], []]) if rng.random() < 0.85
        ]
        for code in bundle + rng.choices(STOCK_CODES, k=rng.randint(1, 3)):
            values = invoice | {
                "stock_code": code,
                "description": rng.choice(DESCRIPTIONS),
                "quantity": rng.choice([0, -2, *[1, 1, 2, 3, 12] * 8]),
                "unit_price": rng.choice(
                    [0.0, -1.0, float("nan"), 1e-6, *[0.1, 0.3, 2.5, 4.95] * 15]
                ),
                "invoice_date": invoice_ts
                + timedelta(minutes=rng.choice([0, 0, 0, 90])),
            }
            yield {name: _maybe_null(rng, value) for name, value in values.items()}


def _generate_ledger(rng):
    edge_cases = [
        make_invoice_line(customer_id=1, invoice_no=None),
        make_invoice_line(customer_id=2, invoice_no="5", stock_code=None, country=None),
        make_invoice_line(
            customer_id=3,
            invoice_date=datetime(2023, 10, 31, 23, 59),
            stock_code="only one buyer",
        ),
        make_invoice_line(customer_id=4, quantity=2**31 - 1, unit_price=1e-9),
        make_invoice_line(
            customer_id=4, quantity=2**31 - 1, unit_price=1e-9, invoice_no="2"
        ),
        make_invoice_line(customer_id=5, quantity=80_000),
        make_invoice_line(customer_id=5, quantity=70_000),
        *[
            make_invoice_line(customer_id=6, invoice_no=f"x{number}", stock_code=None)
            for number in range(4)
        ],
    ]
    return (
        _add_duplicates(
            rng,
            [
                *_generate_invoice_lines(
                    rng, range(520), datetime(2024, 1, 1), 365, CUSTOMER_IDS
                )
            ],
        )
        + edge_cases
    )


def _generate_feed(rng):
    lines = list(
        _generate_invoice_lines(
            rng,
            range(480, 700),
            FEED_START - timedelta(days=40),
            125,
            [*CUSTOMER_IDS[:60], 900, 901],
        )
    )
    lines += [
        make_invoice_line(customer_id=4, invoice_no="2"),
        make_invoice_line(customer_id=1),
        make_invoice_line(customer_id=1),
    ]
    messages = [
        {"message_id": n, "sent_at": _random_timestamp(rng, FEED_START, 59), **row}
        for n, row in enumerate(lines)
    ]
    return _add_duplicates(rng, messages)


def _generate_exports():
    records = [
        '2,B,"Tea, loose",1,2024-01-03 00:00:00,2,17.0,France',
        '3,B,"A 7"" nail",1,2024-03-31 01:30:00,0.5,17.9,',
        '4,B,"never closed,1,2024-01-03 00:00:00,2,17,France',
        '5,B,Mug,1,2024-01-03 00:00:00,2,18,"France',
        "6,B,too few",
        f"{RECORD},too many",
        " ",
        '"7"," B ","",2.0,2024-02-30 00:00:00,1e3,x,"Côte d\'Ivoire"',
        "8,B,Mug,2147483648,2024-1-3 00:00:00,.5,9223372036854775808,France",
        "9,B,Mug,-0,2024-01-03 24:00:00,-0.25,-4.5,France",
        f"10,B,Mug, 1,2024-01-03 00:00:60,{'9' * 400},+5,France",
    ]
    files = [
        ("a.csv", "\n".join([HEADER, RECORD, RECORD, *records]).encode()),
        (
            "a.csv",
            "\r\n\r\n".join(["", HEADER, RECORD.replace("Mug", "Crème"), ""]).encode(
                "iso-8859-1"
            ),
        ),
        ("a.csv", b"InvoiceNo,Quantity\n1,2\n3\n"),
        ("b.csv", f"\ufeff{HEADER}\n{RECORD}\n".encode()),
        ("b.csv", f"{HEADER}\n".encode()),
        (
            "c.csv",
            b' CustomerID ,"Quantity",Note,UnitPrice,InvoiceDate,StockCode,InvoiceNo,Quantity\n5,3,,4,,A,1,9',
        ),
        (
            "d.csv",
            "\n".join(
                [HEADER, *[RECORD.replace(",2,", f",{n},") for n in range(2100)]]
            ).encode(),
        ),
        ("e.csv", None),
        ("e.csv", b""),
        ("e.csv", b"\r\n\n"),
        ("f.csv", f"{HEADER.lower()}\n{RECORD}".encode()),
        ("g.csv", f"\ufeff{HEADER}\n{RECORD}".encode() + "é".encode("iso-8859-1")),
    ]
    return [
        {
            "file_id": n,
            "file_name": name,
            "delivered_at": FEED_START + timedelta(days=n // 2),
            "content": content,
        }
        for n, (name, content) in enumerate(files)
    ]


def _random_stock_codes(rng):
    codes = rng.choice(BUNDLES)[:2] + rng.choices([*STOCK_CODES, None, "unsold"], k=8)
    return _maybe_null(rng, codes[: rng.randrange(11)], 0.1)


def _generate_requests(rng):
    requests = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng, FEED_START, 90),
            "customer_id": _maybe_null(
                rng, _random_customer_id(rng, [*CUSTOMER_IDS, 1, 2, 6, 999]), 0.1
            ),
            "country": _maybe_null(rng, rng.choice([*COUNTRIES, "Atlantis"]), 0.1),
            "stock_code": _maybe_null(
                rng, rng.choice([*STOCK_CODES, *BUNDLES[3] * 5, "unsold"]), 0.1
            ),
            "cart": _random_stock_codes(rng),
            "top_n": rng.choice([None, 0, -1, 1, 2, 3, 5, 20, 30, 2**31 - 1]),
        }
        for request_id in range(250)
    ]
    return _add_duplicates(rng, requests)


def _generate_served_lists(rng):
    served_lists = [
        {
            "recommender": rng.choice(["one", "one", "One", "two", None]),
            "customer_id": _maybe_null(
                rng, _random_customer_id(rng, [*CUSTOMER_IDS, 2, 999])
            ),
            "stock_codes": _random_stock_codes(rng),
        }
        for _ in range(300)
    ]
    served_lists += [
        {"recommender": "mute", "customer_id": RESELLER_ID, "stock_codes": []},
        {"recommender": "lost"},
    ]
    return [
        {"list_id": n, "served_at": _random_timestamp(rng, FEED_START, 90), **row}
        for n, row in enumerate(served_lists)
    ]


def _generate_predictions(rng):
    predictions = [
        {
            "model": rng.choice(
                ["crm_rules", "crm_rules", "crm_rules", "CRM_rules", None]
            ),
            "customer_id": _maybe_null(
                rng, _random_customer_id(rng, [*CUSTOMER_IDS, 999])
            ),
            "predicted": rng.choice([1, 1, 1, 1, 0, -1, None]),
        }
        for _ in range(900)
    ]
    predictions += [
        {"model": "crm_rules", "customer_id": customer_id, "predicted": 1}
        for customer_id in (1, 2, 4, 6)
    ]
    predictions += [
        {"model": "never", "customer_id": customer_id, "predicted": 0}
        for customer_id in CUSTOMER_IDS[:20]
    ]
    return [
        {"guess_id": n, "scored_at": _random_timestamp(rng, FEED_START, 2), **row}
        for n, row in enumerate(predictions)
    ]
