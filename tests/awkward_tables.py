"""Small edge-case tables with ties, duplicates, nulls and text that can break file formats, paths and parsers.

All values, including the malformed text, are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from lakedock.catalog import CATALOG_COLUMNS, STAGES
from tests.support import HEADER

SOURCES = ["shop", "Shop", "007", "2024-01-01", "a b%20+c", "é=[x]{y}*#?", " padded "]

# Includes a leap day, month boundaries and the Central European daylight saving time gap.
TIMES = [
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 8, 12),
    datetime(2024, 1, 9, 12, 30),
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 2, 1),
    datetime(2024, 2, 15),
    datetime(2024, 2, 29, 8),
    datetime(2024, 3, 1),
    datetime(2024, 3, 31, 1, 59, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 31, 3, 0, 1),
]

TEXTS = [
    None,
    None,
    "",
    " ",
    "\t",
    "plain",
    "Plain",
    " plain ",
    "a,b",
    'say "hi"',
    '"',
    "\\",
    'x\\"',
    "end\\",
    "two\nlines",
    "cr\r\nlf",
    "\nlead",
    "NULL",
    "#hash",
    "ÉTÉ",
    "été",
    "e\u0301te\u0301",
    "\ufffd",
    "\uffff",
    "😀",
    "\u00a0",
    "\x00",
    "long " * 3000,
]
IMAGES = [
    None,
    None,
    None,
    None,
    "",
    " ",
    "NULL",
    " n/A ",
    "None",
    "nullx",
    "https://",
    "HTTP://a/b.jpg",
    " https://a/b.jpg\n",
    "https://a/b c.jpg",
    "httpſ://a",
    "front.jpg",
    "data:image/png;base64,AAAA",
    "\uffff",
    "😀",
]
NUMBERS = [
    None,
    "",
    " ",
    "0",
    "007",
    " 12 ",
    "12.5",
    "12.50",
    "12.505",
    "12.",
    ".5",
    "12,50",
    "-1",
    "+1",
    "1e3",
    "€9",
    "XL",
    "999999999",
    "1000000000",
    "9999999999.99",
    "10000000000",
    "١٢",
    "12\n",
    "1\n2",
    "\x00\x1f7\x01",
    "7\x7f",
]
HEADERS = [
    HEADER,
    HEADER,
    HEADER,
    HEADER.upper(),
    f"\ufeff{HEADER}\r",
    '"product_id",name,brand,category,size,price,"Image"',
    ",image",
    "product_id,,image,,,,",
    "product_id,name,brand,image",
    "image,product_id",
    "product_id,image,price,price,grade,,name",
    'image,"a,b","c\\"d"',
    f"{HEADER},",
    "IMAGE",
    f"{HEADER},Image",
    "product_id, image",
    '"ima"ge,x',
    '"unclosed,image',
    ",,",
    " \t",
    "",
    "\ufeff",
    None,
]
LINES = [
    "1,a,b,c,1,2,x.jpg",
    "2,a,b,c,1,2,",
    '3,a,b,c,1,2,""',
    "4,a,b,c,1,2, ",
    "010, pad ,b,c,1,2,NULL",
    "5,short",
    "x",
    "6,a,b,c,1,2,x.jpg,extra,more,,fields",
    '7,"a,b",b,c,1,2,x.jpg',
    '8,"a\\"b\\\\",b,c,1,2,x.jpg',
    '9,"a""b",b,c,1,2,',
    '10,"unclosed,b,c,1,2,x.jpg',
    '11,5" disk,b\\,c,1,2,x.jpg',
    HEADER,
    f'"{HEADER}"',
    HEADER.upper(),
    ",,,,,,",
    "12,a,b,c,1,2,x.jpg\r",
    "13,a,b,c,1,2,\r",
    "\r",
    "14,bro\rken,b,c,1,2,x.jpg",
    "15,bro\nken",
    "#16,é,😀,c,1,2,x.jpg",
    "",
    "  ",
    f'17,"{"long, " * 4000}",b,c,1,2,x.jpg',
]
MESSAGES = [
    "STARTING: shop/a.csv",
    "STARTING: ",
    "starting: x",
    "SUCCESS: raw 12 rows",
    "SUCCESS: raw 007 rows",
    "END",
    "",
    f"SUCCESS: raw {'9' * 19} rows",
    "SUCCESS: raw 12 rows ",
    "SUCCESS: raw 12 rows\n",
    "SUCCESS: a b 3 rows",
    "SUCCESS: archive",
    "SUCCESS: archive ",
    "SUCCESS: ",
    "FAILURE: valid disk - full",
    "FAILURE: ",
    "FAILURE: raw",
    "ABORTING: archived",
    "ABORTING:",
]
STAMPS = [
    "2024-03-31 02:30:00,123",
    "2024-02-29 23:59:59,999",
    "2024-01-05 10:00:00,000",
    "1999-12-31 00:00:00,001",
]
BAD_STAMPS = [
    "2023-02-29 10:00:00,000",
    "2024-01-05 24:00:00,000",
    "2024-01-05 10:00:60,000",
    "2024-01-05 10:00:00.000",
]
EXPORTS = [
    f'{HEADER}\n1,"a,""b""\nc\\", pad ,,"",x\\,x.jpg\n\n2,short\n{HEADER}\n,,,,,,\n3,,,,,,x.jpg,long'.encode(),
    b"\xef\xbb\xbf"
    + HEADER.upper().encode()
    + b'\r\n1,"caf\xe9\r\n",,,,,\r\n1,"caf\xe9\r\n",,,,,\r\n2,,,,,, \r\n',
    HEADER.encode(),
    b"image,product_id\nx.jpg,1\n",
    b"",
]
REQUIRED_COLUMN_RULES = [
    [],
    None,
    ["IMAGE", "image", None, "Price"],
    ["name", "product_id"],
    ["image", "grade"],
    [" image"],
]


def _generate_catalog_rows(rng: random.Random) -> list[tuple]:
    ids = [
        None,
        "",
        "0",
        "00",
        " 0",
        "a",
        "A",
        "é",
        "\uffff",
        "😀",
        *map(str, range(1, 30)),
    ]
    rows = []
    for _ in range(1200):
        file_no = rng.randrange(len(TIMES))
        time = TIMES[file_no] if rng.random() < 0.8 else rng.choice(TIMES)
        image = (
            rng.choice(IMAGES)
            if rng.random() < 0.8
            else f"https://a/{rng.randrange(200)}.jpg"
        )
        is_plain = rng.random() < 0.4
        texts = ["plain" if is_plain else rng.choice(TEXTS) for _ in range(3)]
        numbers = ["1" if is_plain else rng.choice(NUMBERS) for _ in range(2)]
        product_id = "0" if rng.random() < 0.3 else rng.choice(ids)
        rows.append(
            (
                rng.choice(SOURCES),
                f"file {file_no % 5}%.csv",
                time,
                product_id,
                *texts,
                *numbers,
                image,
            )
        )
    rows.append((SOURCES[0], "nulls.csv", TIMES[0], *[None] * len(CATALOG_COLUMNS)))
    rows.append((SOURCES[0], "header.csv", TIMES[0], *CATALOG_COLUMNS))
    return rows + rng.choices(rows, k=150)


def _number_lines(rng: random.Random, lines: list[str]) -> list[tuple[int, str]]:
    """Assign increasing line numbers, with gaps wide enough to spread a file across several blocks."""
    return list(zip(sorted(rng.sample(range(-100_000, 400_000), len(lines))), lines))


def _deliveries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    body = rng.choices(LINES, k=6)
    bodies = [
        [],
        ["", " "],
        body,
        body,
        body,
        body[::-1],
        [*body, body[0]],
        ["1,a,b,c,1,2,x.jpg"],
        ["2,a,b,c,1,2,"],
    ]
    name_templates = ["product_catalog_{}.csv"] * 6 + [
        "product_catalog_{} (é) [1]%41+.csv",
        "product_catalog_{}.csv.tmp",
        "Product_catalog_{}.csv",
        "productXcatalog_{}.csv",
    ]
    deliveries = []
    lines = [(999, 1, "of no delivery")]
    for delivery_id in range(70):
        header = (
            HEADERS[delivery_id]
            if delivery_id < len(HEADERS)
            else rng.choice([HEADER, rng.choice(HEADERS)])
        )
        file_name = rng.choice(name_templates).format(delivery_id)
        deliveries.append(
            (delivery_id, rng.choice(SOURCES), file_name, rng.choice(TIMES), header)
        )
        texts = rng.choice(bodies) if rng.random() < 0.7 else rng.choices(LINES, k=40)
        lines += [(delivery_id, *line) for line in _number_lines(rng, texts)]
    return deliveries, lines


def _generate_run_events(rng: random.Random) -> list[tuple]:
    events = []
    for run in range(160):
        attempt = (
            f"run{run % 120}",
            rng.choice(SOURCES[:3]),
            f"file {rng.randrange(8)}%.csv",
        )
        time = rng.choice(TIMES)
        for stage in [
            *STAGES[: rng.randint(1, 8)],
            *rng.choices([*STAGES, "other"], k=rng.randrange(3)),
        ]:
            time += timedelta(
                microseconds=rng.choice(
                    [0, 1, 1_500_000, 60_000_000, 3_600_000_000, -2_000_000]
                )
            )
            status = rng.choices(["ok", "failed", "skipped", "OK"], [20, 1, 1, 1])[0]
            n_rows = rng.choice(
                [{"raw": 5, "valid": 3, "invalid": 2}.get(stage)] * 6 + [None, 4]
            )
            events.append((*attempt, stage, status, n_rows, None, time))
    return events + rng.choices(events, k=60)


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        timestamp = rng.choice(STAMPS if rng.random() < 0.9 else BAD_STAMPS)
        level = rng.choices(
            ["INFO", "ERROR", "CRITICAL", "X", "info", ""], [30, 1, 1, 1, 1, 1]
        )[0]
        return rng.choices(
            [
                f"{timestamp} - {level} - {rng.choice(MESSAGES)}",
                "\tat frame",
                "",
                timestamp,
            ],
            [12, 2, 1, 1],
        )[0]

    line_counts = {1: 600, 2: 40, 3: 1, -4: 12}
    return [
        (log_id, *line)
        for log_id, n in line_counts.items()
        for line in _number_lines(rng, [generate_line() for _ in range(n)])
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    deliveries, delivery_lines = _deliveries(rng)
    archived_keys = [(source, name) for _, source, name, *_ in deliveries[::6]]
    archived_keys += [(SOURCES[0], name) for _, _, name, *_ in deliveries[1::6]]
    archived_keys += [
        (source, f"file {number}%.csv")
        for source in SOURCES
        for number in range(0, 8, 2)
    ]
    limits = [0.0, 0.2, float("nan"), None, 0.25, -1.0]
    tables = {
        "catalog_rows": _generate_catalog_rows(rng),
        "catalog_lines": _number_lines(rng, [*LINES, *rng.choices(LINES, k=100)]),
        "deliveries": deliveries,
        "delivery_lines": delivery_lines,
        "export_files": [
            (-number, SOURCES[-1], "same.csv", content)
            for number, content in enumerate(EXPORTS)
        ],
        "archived_files": [
            (*key, rng.choice(TIMES), rng.choice([0, 48]))
            for key in dict.fromkeys(archived_keys)
        ],
        "run_events": _generate_run_events(rng),
        "log_lines": _generate_log_lines(rng),
        "feed_rules": [
            *zip(SOURCES, limits, REQUIRED_COLUMN_RULES),
            ("silent", 0.5, ["image"]),
        ],
        "revised_limits": [
            *zip(SOURCES, [0.2, None, 0.0, 0.1]),
            (SOURCES[5], 0.19),
            ("silent", 1.0),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
