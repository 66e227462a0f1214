"""Small synthetic test tables with deliberately malformed text.

Values are drawn from short lists, so ties, duplicates and boundary cases are frequent. Keys are
skewed: one receipt number and one client each account for about a third of the rows.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyline.schema import RECEIPT_FIELDS

RECEIPT_NUMBERS = [
    "",
    "NA",
    "007",
    "7",
    "r1",
    "R1",
    "é",
    "e",
    "📦",
    "＊",
    "R📦1",
    "a,b",
    'q"',
    "x" * 300,
]
RECEIPT_NUMBERS += [
    "x" * 299,
    "x" * 150 + "y" + "x" * 149,
    *(f"R{n}" for n in range(150)),
]
CLIENTS = [
    "",
    "NA",
    "k1",
    "K1",
    "K-1",
    "K1\u200b",
    "0042",
    "42",
    "K＊",
    "K📦",
    "-",
    "#K",
    "K\\",
]
CLIENTS += ['K "2", east', "K\n3", "K\r\n4", "it's", "\x00K"]
TYPES = ["C"] * 12 + ["V"] * 6 + ["X", "CV", "С", ""]
AMOUNTS = [
    "0",
    "0.6",
    "-1.9",
    "0.000001",
    "100",
    "100",
    "100.5",
    "2500000",
    "5000000",
    "-7500000",
]
AMOUNTS += [
    "123456789012345.000001",
    "123456789012345.000002",
    "123456789012345.000003",
]

MISSING = [None, "", "NA", "null", "#N/A N/A"]
PADDING = [" ", "\t", "\xa0", "\u3000", "\u2028", "\x85", "\u200b", "\n"]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-04-01 24:00:00",
    "2024-04-01 23:59:60",
    "2024-4-1",
    "2024-04-01\n",
]
EDGE_CASE_DATES += ["1677-12-31", "1678-01-01", "2261-12-31 23:59:59", "2262-01-01"]
EDGE_CASE_DATES += ["2024-04-01T10:00:00", "2024-03-10 02:30:00", "２０２４-04-01"]
EDGE_CASE_DATES += ["0000-01-01", " ", "1970-01-01"]
EDGE_CASE_AMOUNTS = ["1,000", "12d", "inf", "1e40", "1e22", "0e50", "1e-999999999"]
EDGE_CASE_AMOUNTS += [
    " 5. ",
    "+.5",
    "-",
    ".",
    "1.25E+2",
    "0.0000005",
    "-0.0000005",
    "0.00000049",
]
EDGE_CASE_AMOUNTS += ["\xa07", "１２", "1e", "\v8\f"]

LEDGER_DAYS = [date(2023, 11, 20) + timedelta(n) for n in range(75)]
LEDGER_DAYS += [date(1970, 1, 1), date(2023, 8, 31), date(2024, 4, 1)]
STAGED_DAYS = [date(2024, 2, day) for day in (14, 15, 29)] + [
    date(2024, 3, d) for d in (1, 15, 16)
]
FEED_DAYS = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2)]
RUN_TIMESTAMPS = [
    datetime(2024, 2, 15, 23),
    datetime(2024, 2, 15, 23, 0, 0, 1),
    datetime(2024, 3, 1),
]
RUN_TIMESTAMPS += [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
    datetime(2024, 3, 11, 23, 59, 59),
]
RUN_TIMESTAMPS += [datetime(2024, 3, 12), datetime(2024, 2, 20), datetime(2024, 3, 20)]

HEADERS = [
    ["number", "date", "client_code", "amount", "client_type"],
    [" STT\t", "Date", "Client Code", "Client Type\xa0", "AMOUNT", "Remark"],
    ["remark", "number", "amount", "stt", "date", "client_type", "client_code"],
    ["date", "stt", "amount", "amount", "", "a,\nb", "client_code", "client_type"],
    ["number", "posted", "client_code", "total", "client_type"],
    ["stt", "date", "Client  Code", "client_type", "amount"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    rng = Random(seed)
    return {
        "base_feed": [line | {"number": line["stt"]} for line in _feed(rng)],
        "override_feed": _feed(rng),
        "feed_files": _generate_archive_rows(rng),
        "staged_base": _generate_staging_rows(rng),
        "staged_override": _generate_staging_rows(rng),
        "receipt_ledger": _generate_ledger_rows(rng),
    }


def generate_edge_case_csv(rng: Random, header: list[str], n_records: int) -> str:
    """Generate CSV text with mixed line endings, blank lines, quoted newlines and ragged rows."""
    records = [header]
    for _ in range(n_records):
        line = _generate_raw_line(rng)
        names = (name.strip().lower().replace(" ", "_") for name in header)
        fields = [
            (
                _generate_receipt_number(rng)
                if name == "number"
                else line.pop(name, None) or ""
            )
            for name in names
        ]
        length = rng.choices([len(fields), len(fields) + 2, 3, 1], [20, 1, 1, 1])[0]
        records.append([*fields, "surplus", ""][:length])

    def format_field(field: str) -> str:
        must_quote = any(special in field for special in ',"\r\n')
        if must_quote or rng.random() < 0.1:
            return '"' + field.replace('"', '""') + '"'
        return field

    text = rng.choice(["", "\ufeff"])
    for record in records:
        text += rng.choices(["", "\n", " \t\r\n\n"], [12, 1, 1])[0]
        text += ",".join(map(format_field, record)) + rng.choice(["\n", "\r\n"])
    return rng.choice([text, text.removesuffix("\n").removesuffix("\r"), text + "  "])


def _generate_receipt_number(rng: Random) -> str:
    return "0000000000000" if rng.random() < 1 / 3 else rng.choice(RECEIPT_NUMBERS)


def _generate_receipt(rng: Random, days: list[date]) -> dict:
    return {
        "stt": _generate_receipt_number(rng),
        "date": rng.choice(days),
        "client_code": "KR0000417" if rng.random() < 1 / 3 else rng.choice(CLIENTS),
        "client_type": rng.choice(TYPES),
        "amount": Decimal(rng.choice(AMOUNTS)),
    }


def _generate_raw_line(rng: Random) -> dict:
    line = {
        name: str(value) for name, value in _generate_receipt(rng, FEED_DAYS).items()
    }
    line["date"] += rng.choice(["", "", " 00:00:00", " 08:30:00"])
    line["client_type"] = rng.choice([str.upper, str.lower])(line["client_type"])
    for name in RECEIPT_FIELDS:
        edge_cases = {"date": EDGE_CASE_DATES, "amount": EDGE_CASE_AMOUNTS}.get(
            name, [" ", " NA"]
        )
        padded = rng.choice(PADDING) + line[name] + rng.choice(PADDING)
        variants = [line[name], padded, rng.choice(edge_cases), rng.choice(MISSING)]
        line[name] = rng.choices(variants, [24, 1, len(edge_cases) / 4, 1])[0]
    return line | {
        "remark": rng.choice([*MISSING, " as agreed ", 'said "no"\r\n\r\n,twice\\'])
    }


def _feed(rng: Random) -> list[dict]:
    batches = [
        [_generate_raw_line(rng) for _ in range(rng.randint(1, 20))] for _ in range(40)
    ]
    for original in rng.choices(batches, k=12):
        length = rng.choice([len(original), rng.randint(1, len(original))])
        batches.append(
            rng.sample(original, length) + rng.choice([[], [], original[:1]])
        )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), 2000)]
    lines = []
    for batch_id, batch in enumerate(batches, start=-3):
        received_at = datetime(2024, 3, 1) + timedelta(days=rng.randrange(40))
        received_at += rng.choice([timedelta(0), timedelta(hours=2, minutes=30)])
        for line in batch:
            jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
            metadata = {"batch_id": batch_id, "received_at": received_at + jitter}
            lines.append(line | metadata | {"line_id": ids[len(lines)]})
    return lines


def _generate_archive_rows(rng: Random) -> list[dict]:
    texts = [
        generate_edge_case_csv(rng, header, rng.randrange(40)) for header in HEADERS * 3
    ]
    texts += [
        "",
        "\ufeff",
        " \n\n",
        ",".join(HEADERS[0]),
        ";".join(HEADERS[0]),
        '""',
        texts[0],
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts))]
    metadata = {"file_name": "daily [1].csv", "received_at": datetime(2024, 6, 1)}
    return [
        {"file_id": file_id, "feed": rng.choice([1, 2]), "csv_text": text} | metadata
        for file_id, text in zip(ids, texts)
    ]


def _generate_staging_rows(rng: Random) -> list[dict]:
    rows = [
        _generate_receipt(rng, STAGED_DAYS)
        | {"seq": seq, "staged_at": rng.choice(RUN_TIMESTAMPS)}
        for seq in [2**63 - 1, *rng.sample(range(-5000, 5000), 400)]
    ]
    return rows + rng.choices(rows, k=60)


def _generate_ledger_rows(rng: Random) -> list[dict]:
    receipt_numbers = dict.fromkeys(
        [" padded\t", *RECEIPT_NUMBERS[:60], *(f"L{n}" for n in range(900))]
    )
    rows = [
        _generate_receipt(rng, LEDGER_DAYS) | {"stt": stt} for stt in receipt_numbers
    ]
    for n in range(120):
        low_variance_fields = {
            "stt": f"S{n}",
            "client_code": f" S{n % 6} ",
            "amount": Decimal(n % 7) / 10 + 100,
        }
        type_override = {"client_type": "V"} if n > 20 else {}
        rows.append(
            _generate_receipt(rng, LEDGER_DAYS) | low_variance_fields | type_override
        )
    return rows
