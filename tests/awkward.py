"""Small edge-case tables with nulls, duplicates, ties, skewed keys and unusual text.

All names, contact details and malformed values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

from loadbay.learning.customer_match import MATCH_REVIEWS
from loadbay.sources import app, outlets, partner, shop, wholesale
from loadbay.warehouse.model import CUSTOMERS, FACTS, PRODUCTS

ALL_TABLES = (
    *(CUSTOMERS, PRODUCTS, FACTS),
    *(shop.CUSTOMERS, shop.ORDERS),
    *partner.TABLES,
    *wholesale.TABLES,
    *(partner.LISTINGS, MATCH_REVIEWS, outlets.FILES, app.MESSAGES),
)

BLANKS = [None, "", "  "]
SOURCES = ["shop"] * 9 + ["store", "partner", "Shop", "shop ", "", "007", "a/b=c%20*"]
IDS = [1] * 12 + [*range(-2, 26), 2**20, 2**40, 2**62 + 1]
CODES = [
    *BLANKS,
    *["P-1"] * 6,
    " P-1 ",
    "p-1",
    "P-2",
    "P-3",
    "P-3\t",
    "Я-4",
    "😀",
    "-1",
]
NAMES = [
    *BLANKS,
    "Relu Bemume",
    " relu bemume ",
    "Relu Bemome",
    "Rel Bemum",
    "Relu\xa0Bemume",
]
NAMES += [
    "Лоти Морераос",
    "лоти мореpаос",
    "Te\u0301ge Resame",
    "Tége Resame",
    "Bo 😀😀😀😀😀",
    "Bo Li",
]
TOWNS = [*BLANKS, *["Fafopu"] * 4, " FAFOPU", "Потузо", "\t"]
EMAILS = [*BLANKS, "n/a", "@", *["none@mail.example"] * 8]
EMAILS += [f"{name}{n}@mail.example" for n in range(12) for name in ("relu", " RELU")]
PHONES = [*BLANKS, "123456", "١٢٣٤٥٦٧٨", *["0000000"] * 8]
PHONES += [f"{prefix}{n:03}" for n in range(14) for prefix in ("+999 00 ", "(999)00-")]
BRANDS = [
    *BLANKS,
    "Dasa",
    "DASA",
    " dasa",
    "Kado",
    "Ёлка",
    "ёлка",
    "\uff41",
    "😀",
    "-1",
]
WORDS = [
    "grey",
    "Grey",
    "kettle",
    "lamp",
    "x1",
    "deluxe",
    "\u212aettle",
    "чайник",
    "--",
]
STATES = [*BLANKS, "new", " NEW ", "paid", "Paid\t", "ОТМЕНА", "on hold"]
DATES = ["2024-01-05", "2024-02-29", " 2024-03-31 ", "2024-06-01"] * 9 + [*BLANKS]
DATES += [
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2023-02-29",
    "2024-3-7",
    "2024-03-07\n",
]
DATES += [
    "07.03.2024",
    " 29.02.2024",
    "31.04.2024",
    "２０２４-01-05",
    "2024-01-05T10:00",
]
TOTALS = ["10", "12.5", " -0.07 ", "007.10", "999999999999.99"] * 7 + [*BLANKS]
TOTALS += [
    "1,5",
    "-12,25",
    "1,000,5",
    "1.005",
    "1e3",
    ".5",
    "5.",
    "+5",
    "5\n",
    "1" * 13,
    "٥",
]
AMOUNTS = [None, *map(Decimal, ["0.00", "-3.10", "12.50", "9999999999999999.99"])]
DAYS = [
    date(2023, 12, 31),
    *(date(2024, *day) for day in [(2, 29), (3, 1), (3, 31), (4, 1)]),
]

# Run boundaries, the timestamps just before them, and a time in New York's DST gap.
TIMES = [datetime(2024, month, 1) for month in range(1, 7)]
TIMES += [timestamp - timedelta(microseconds=1) for timestamp in TIMES]
TIMES += [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11, 2, 30),
    datetime(2024, 5, 2),
]

CSV_HEADERS = ["receipt,sold_on,sku,qty,amount,note"] * 4 + [
    "\ufeff RECEIPT ,Sold_On,sku,qty,amount,note",
    "receipt,sold_on,sku,amount,qty,till",
    "receipt,sold_on,sku,qty,amount",
    "receipt,sold_on,sku,qty,amount,sku",
    "receipt,sold_on,code,qty,amount,note,,",
    '"receipt",sold_on,sku,qty,amount,note',
    "",
]
CSV_FIELD_VALUES = [
    ["R-1", "r-1", '" R-2"', '"R""3"', "R-4", "Ч-5", " "],
    ["2024-01-05", " 2024-02-29", '"2024-03-01"', "2024-02-30"],
    ["P-1", " P-2 ", "p-1", ""],
    ["1", "007", "12", "-1"],
    ["10", "3", "-0.5", '"1,5"'],
    ["", "", "", '"a,b"', '"say ""hi"""', "чек", '"open', 'a"b', '"a"b', "a,b"],
]

ORDER_REFS = ['"A-1"'] * 4 + [f'"A-{n}"' for n in range(2, 12)]
ORDER_REFS += ['"a-1"', '" A-1"', '"\\u0041-2"', '":"', '"7"', '""', "7", "null"]
USERS = [
    '"U-1"',
    '""',
    '"{\\"ref\\":\\"x\\"}"',
    '{"ref":"U-2","ok":true}',
    '{"ref":3}',
    "4",
    "[]",
]
NUMBERS = [
    "2",
    '"2"',
    '"007"',
    "2.0",
    "12.30",
    "1.500",
    "1e2",
    "-0",
    "12345678.5",
    '" 2"',
]
NUMBERS += ["1234567890", "null", "true", "[2]", '"2:"']
SKUS = [
    '"P-1"',
    '"P-2"',
    '" P-1 "',
    '"\\u042f-4"',
    '"\\ud83d\\ude00"',
    "1",
    "null",
    "{}",
]
MALFORMED_BODIES = [
    *BLANKS,
    "null",
    "7",
    '"text"',
    "true",
    "[]",
    "{}",
    "not json",
    '{"order":"A-1"',
]
MALFORMED_BODIES += [
    '{"order":"A-1","lines":[]} x',
    '{"order":"A-1","lines":[]},1]',
    '{"order":"A-1","lines":[]}{"order":"A-2","lines":[]}',
    '[{"order":"A-1","lines":[]}]',
    '{"Order":"A-1","lines":[]}',
    '{"order":"A-1","lines":"[]"}',
    '{"order":"A-1","lines":{"sku":"P-1"}}',
    "{'order':'A-1','lines':[]}",
    '{"order":"A-1","lines":[01]}',
    '{"order":"A-1","lines":[1e5.5]}',
    '{"order":"A-1","lines":[NaN]}',
    '{"order":"A-1","lines":[1,]}',
    '{"order":"A\t1","lines":[]}',
    '{"order":"A\\x","lines":[]}',
    "{1:2}",
    ' {\n"order" : "A-20", "lines" : [ {"qty" : 3 } ] }\n',
    '{"a.b":1,"a":{"b":"x","":[[null,{"\\u0063":[false]}],[]]},"9":"a:\\"b\\":1"}',
]


def generate_edge_case_tables(seed):
    """Return (table, rows) pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    builders = (
        _generate_warehouse_tables,
        _generate_shop_tables,
        _generate_partner_tables,
        _generate_wholesale_tables,
        _generate_delivery_tables,
        _generate_listing_tables,
    )
    return [
        (table, rng.sample(rows, len(rows)))
        for builder in builders
        for table, rows in builder(rng)
    ]


def _generate_warehouse_tables(rng):
    choice = rng.choice
    customers = sorted({(choice(SOURCES), choice(IDS)) for _ in range(130)})
    products = sorted({(choice(SOURCES), choice(CODES[1:])) for _ in range(50)})
    facts = []
    for source, order_id in sorted(
        {(choice(SOURCES), rng.randrange(-5, 90)) for _ in range(150)}
    ):
        customer_id = choice([None, *IDS])
        dimension_keys = choice(
            ["-1", _key(source, customer_id), _key(source, 2)]
        ), _key(source, choice(CODES))
        facts.append(
            (
                source,
                order_id,
                customer_id,
                *dimension_keys,
                *_random_order_values(rng),
                choice(TIMES),
            )
        )
    yield CUSTOMERS, [
        (*natural_key, _key(*natural_key), *_random_person(rng), choice(TIMES))
        for natural_key in customers
    ]
    yield PRODUCTS, [
        (
            *natural_key,
            _key(*natural_key),
            _random_title(rng),
            choice(BRANDS),
            choice([None, "kitchen", "lighting"]),
        )
        for natural_key in products
    ]
    yield FACTS, facts


def _generate_shop_tables(rng):
    choice = rng.choice
    target_ids = [None] * 25 + [99, *IDS]
    yield shop.CUSTOMERS, [
        (customer_id, *_random_person(rng), choice(target_ids))
        for customer_id in range(-1, 34)
    ]
    timestamps = [*TIMES, datetime(2024, 6, 2), datetime(2024, 6, 30)]
    versions = sorted(
        {(choice([7, rng.randrange(110)]), choice(timestamps)) for _ in range(280)}
    )
    orders = [
        (
            order_id,
            choice([None, *IDS]),
            choice(CODES),
            *_random_order_values(rng),
            timestamp,
        )
        for order_id, timestamp in versions
    ]
    yield shop.ORDERS, _with_duplicates(rng, orders)


def _generate_partner_tables(rng):
    choice = rng.choice
    change_ids = [
        -(2**62),
        -65,
        -64,
        -1,
        *range(128),
        *rng.sample(range(192, 400), 150),
        2**62,
    ]
    order_numbers = [None] * 3 + [7] * 25 + [*range(50)]
    orders = [
        (
            change_id,
            choice(order_numbers),
            choice([None, 77, *IDS]),
            choice([*CODES, "P-9"]),
            choice(DATES),
        )
        + (
            choice(STATES),
            choice([None, -1, 0, 1, 2]),
            choice(TOTALS),
            choice([*BLANKS, 'a\n"b"😀']),
        )
        + (choice(TIMES), choice(TIMES))
        for change_id in change_ids
    ]
    yield partner.ORDERS, _with_duplicates(rng, orders)
    repeated_profiles = [_random_person(rng), (None,) * 4]
    buyers = [
        (
            change_id,
            choice([None, *IDS]),
            *choice(
                [choice(repeated_profiles), _random_person(rng), _random_person(rng)]
            ),
        )
        + (choice(TIMES), choice(TIMES))
        for change_id in range(130)
    ]
    yield partner.BUYERS, _with_duplicates(rng, buyers)
    yield partner.PRODUCTS, [
        (
            product_id,
            choice(CODES),
            _random_title(rng),
            choice(BRANDS),
            choice([None, 99, *IDS]),
            choice(BLANKS),
        )
        for product_id in range(-3, 30)
    ]
    yield partner.CATEGORIES, [
        (
            category_id,
            choice([None, 99, category_id, category_id + 1, *[category_id - 1] * 6]),
            choice(BRANDS),
        )
        for category_id in range(30)
    ]
    yield MATCH_REVIEWS, [
        (
            review_id,
            choice(IDS),
            choice(IDS),
            choice([None, True, False]),
            choice(TIMES),
        )
        for review_id in range(60)
    ]


def _generate_wholesale_tables(rng):
    ids = [None, *IDS]
    choice = rng.choice
    numbers = [None, 0.0, -1.0, float("nan"), float("inf"), *[1.5, 2.0] * 5]
    ship_dates = [None, *(datetime(year, 1, 1) for year in (1997, 1998, 1999, 2000))]
    lines = [
        (
            choice(IDS),
            choice([None, 1, 1, 2]),
            choice(ids),
            choice(ids),
            choice(numbers),
            choice(numbers),
        )
        + (choice(ship_dates),)
        for _ in range(300)
    ]
    yield wholesale.LINES, _with_duplicates(rng, lines)
    yield wholesale.ORDERS, [
        (order_id, choice(ids), choice([None, *TIMES])) for order_id in range(20)
    ]
    for table in (wholesale.CUSTOMERS, wholesale.PARTS, wholesale.SUPPLIERS):
        yield table, [(key,) for key in rng.sample(range(-2, 26), 18)]


def _generate_delivery_tables(rng):
    choice = rng.choice

    def generate_csv_line():
        return choice(
            ["", *[",".join(map(choice, CSV_FIELD_VALUES[: choice([5, 6, 6, 6])]))] * 9]
        )

    files = [
        [header] + [generate_csv_line() for _ in range(choice([0, 3, 25]))]
        for header in CSV_HEADERS
    ]
    files.append([CSV_HEADERS[0]] + [generate_csv_line() for _ in range(150)])
    files += [files[-1], files[-1][:-1], files[-1][:1] + files[-1][:0:-1], files[0]]
    yield outlets.FILES, [
        (f"{'Bб😀ａ'[index % 4]}{index}.csv", line_no, text)
        for index, file in enumerate(files)
        for line_no, text in zip(sorted(rng.sample(range(-2, 400), len(file))), file)
    ]

    def generate_order_line():
        line_json = f'{{"sku":{choice(SKUS)},"qty":{choice(NUMBERS)},"price":{choice(NUMBERS)}}}'
        return choice([line_json] * 8 + ["null", "5", '"P-1"', "{}", f"[{line_json}]"])

    def generate_message_body():
        lines = ",".join(generate_order_line() for _ in range(choice([0, 3, 6, 9])))
        return (
            f'{{"order":{choice(ORDER_REFS)},"user":{choice(USERS)},"lines":[{lines}]}}'
        )

    bodies = MALFORMED_BODIES + [generate_message_body() for _ in range(60)]
    messages = [
        (message_id, choice(TIMES), body) for message_id, body in enumerate(bodies)
    ]
    yield app.MESSAGES, _with_duplicates(rng, messages)


def _generate_listing_tables(rng):
    choice = rng.choice
    listings = [
        (
            listing_id,
            choice(CODES),
            _random_title(rng),
            choice(BRANDS),
            choice([None, 99, *IDS]),
            None,
            choice(TIMES),
        )
        for listing_id in range(-3, 40)
    ]
    yield partner.LISTINGS, _with_duplicates(rng, listings)


def _key(*parts):
    return sha256(
        "".join(f"{len(str(part))}:{part}" for part in parts).encode()
    ).hexdigest()


def _random_person(rng):
    return tuple(map(rng.choice, (NAMES, EMAILS, PHONES, TOWNS)))


def _random_order_values(rng):
    return tuple(
        map(rng.choice, (DAYS, [None, "new", "New", "paid"], [None, 1, 2], AMOUNTS))
    )


def _random_title(rng):
    return rng.choice(
        [*BLANKS, *[" ".join(rng.choices(WORDS, k=rng.randrange(1, 9)))] * 12]
    )


def _with_duplicates(rng, rows):
    """Return the rows with random duplicates added, plus many copies of one row to create skew."""
    return (
        rows
        + rng.choices(rows, k=len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) // 2)
    )
