"""Generate small test feeds covering data quality issues. All names, SSNs and corrupted values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    COUNTER_COLUMNS,
    FEEDS,
    FINANCIALS,
    LOANS,
)
from loanloom.snapshots import month_starts

DEALER_CUSTOMER_ID = "CU-dealer"
MONTHS = [str(month) for month in month_starts("2022-10-01", "2025-02-01")]

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "_",
        ".",
        "-",
        "+.",
        "-.5",
        "3.7",
        "+4",
        "007",
        "-0",
        "-0.0",
        "-25",
        "41_",
        "__75__",
    ),
    *(
        " 12",
        "12\t",
        "\n8\r\n",
        "1 2",
        "1,250.00",
        "$300",
        "1.2.3",
        "1.25E+03",
        "1e",
        "1.5f",
        "0x1A",
        "1_000",
        "NaN",
    ),
    *(
        "Infinity",
        "1e39",
        "1e-46",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1000000",
        "1000001",
        "٣",
        "5 ",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "2023-06-15",
        "01/06/2023",
        "2023-6-1",
        "2023-02-30",
        "0000-01-01",
        "0001-01-01",
        "9999-12-01",
    ),
    *(
        "2023-06-01 00:00:00",
        " 2023-07-01\t",
        "2024-03-01\n",
        "2023-06-01 00:00:01",
        "2023-06-01T00:00:00",
        "2023",
    ),
]
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "  ",
        "_",
        "___",
        " _ ",
        "_\n",
        "\t",
        " Padded ",
        "\tTabbed",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "\\",
    ),
    *(
        'back\\"slash',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "end\n",
        "#hash",
        "null",
        "\\N",
        "'",
        "ÉCOLE",
        "名前",
    ),
    *(
        "\U0001f600",
        "￮",
        "﻿mark",
        "nul\x00byte",
        "4 2",
        "42",
        "!4%2",
        "x" * 30,
        "x" * 31,
        "long " * 2000,
    ),
]
EDGE_CASE_IDS = [None, "", " CU1", "cu1", "CU1 ", "\U0001f600", "￮"]

_CATEGORICAL_VALUES = {
    "occupation": ["Nurse", " NURSE ", "Baker", "Media_Manager", "_______"],
    "credit_mix": ["Strong", "Fair", "Weak", "_"],
    "payment_of_min_amount": ["Yes", "No", "Unstated"],
    "payment_behaviour": ["Pays_in_full", "Pays_late", "Low spend", "@#"],
    "type_of_loan": ["Car", "Car, Home,car", "Home, ___,, Study ", "study,STUDY"],
    "credit_history_age": [
        *("120", "-4", "9 years", " 9 YEARS 4 Months "),
        *("9  years", "1000 years", "2 years 1 months\n"),
    ],
}
_CSV_HEADERS = [
    "Customer_ID,Name,Age,SSN,Occupation,snapshot_date",
    'SNAPSHOT_DATE,"ssn",branch,age,name,occupation,customer_id',
    "Customer_ID,Name,Age,SSN,snapshot_date",
    "Customer_ID,Name,Age,Age,SSN,Occupation,snapshot_date",
    "Customer_ID, Name,Age,SSN,Occupation,snapshot_date",
    'Customer_ID,"Name,Age,SSN,Occupation,snapshot_date',
    "Customer_ID,Name,Age,ſſN,Occupation,snapshot_date",
    "",
    None,
]
_CSV_FIELDS = ["", '""', "a", " b ", '"c,d"', '"e""f"', "g\\", '"h\\"', '""""', "é"] * 5
_CSV_FIELDS += ['"open', 'st"ray', '"a"b', ' "a"']


def generate_tables(seed: int = 5, num_customers: int = 40) -> dict[str, list[dict]]:
    """Generate the source tables, keyed by name. One dealer holds about a third of the loans."""
    rng = random.Random(seed)
    customer_ids = [
        DEALER_CUSTOMER_ID,
        *(f"CU{index}" for index in range(num_customers)),
        *EDGE_CASE_IDS,
    ]
    loans = [
        row
        for index in range(3 * num_customers)
        for row in _generate_loan_rows(rng, index, customer_ids)
    ]
    clicks, attributes, financials = [], [], []
    for index, customer_id in enumerate(customer_ids):
        for month in MONTHS:
            key = {"customer_id": customer_id, "snapshot_date": month}
            # Omit all attributes for one month so that it produces no gold rows.
            if rng.random() < 0.6 and month != "2024-04-01":
                attributes.append(key | _generate_attributes(rng, index, month))
            if rng.random() < 0.8:
                financials.append(key | _generate_financials(rng))
            if rng.random() < 0.85:
                max_count = rng.choice([0, 0, 20, 300])
                clicks.append(
                    key
                    | {
                        name: str(rng.randint(-2, max_count))
                        for name in COUNTER_COLUMNS
                    }
                )
    resent_rows = [
        row for row in loans if row["snapshot_date"][5:7] in ("02", "05", "12")
    ]
    return {
        "loan_daily": _inject_dirty_data(rng, loans, LOANS, 0.03),
        "clickstream": _inject_dirty_data(rng, clicks, CLICKSTREAM, 0.01),
        "customer_attributes": _inject_dirty_data(rng, attributes, ATTRIBUTES, 0.12),
        "customer_financials": _inject_dirty_data(rng, financials, FINANCIALS, 0.12),
        "loan_resends": _generate_resends(
            rng, _inject_dirty_data(rng, resent_rows, LOANS, 0.1)
        ),
        "loan_outcomes": [
            {"loan_id": f"L{n}", "defaulted": n % 4 == 0}
            for n in range(3 * num_customers)
            if n % 9
        ],
        "attribute_csv_lines": _generate_landing_lines(rng),
    }


def _generate_loan_rows(rng, index, customer_ids):
    start_index = rng.randrange(len(MONTHS) - 2)
    tenure = rng.choice([6, 12, 18])
    due = rng.choice([100, 250.5, 0.1])
    loan = {
        "loan_id": f"L{index}",
        "customer_id": (
            DEALER_CUSTOMER_ID if index % 3 == 0 else rng.choice(customer_ids)
        ),
    }
    loan |= {
        "loan_start_date": MONTHS[start_index],
        "tenure": tenure,
        "loan_amt": due * tenure,
    }
    balance, overdue = due * tenure, 0
    for installment, month in enumerate(MONTHS[start_index : start_index + tenure + 3]):
        now_due = due if 1 <= installment <= tenure else 0
        payments = (
            [0, 0, now_due]
            if index % 4 == 0
            else [0, now_due, now_due, now_due + overdue, 2 * now_due]
        )
        paid = rng.choice(payments)
        balance = balance - paid
        overdue = overdue + now_due - paid
        amounts = {
            "due_amt": now_due,
            "paid_amt": paid,
            "overdue_amt": round(overdue, 2),
            "balance": round(balance, 2),
        }
        if rng.random() < 0.9:
            row = (
                loan
                | amounts
                | {"installment_num": installment, "snapshot_date": month}
            )
            yield {
                name: None if value is None else str(value)
                for name, value in row.items()
            }


def _generate_attributes(rng, index, month):
    # Some consecutive customers share an SSN, which links them transitively.
    ssn = f"900-00-{index + (index % 6 > 1 and rng.random() < 0.3):04d}"
    age = (
        "unknown"
        if month == "2023-03-01"
        else str(rng.choice([20 + index, 20 + index, 100, 101, -999, 4000]))
    )
    return {
        "name": f"Test Person {index}",
        "age": age,
        "ssn": rng.choice([ssn] * 8 + ["000-00-0000", "#?8", ssn.replace("-", " ")]),
        "occupation": _CATEGORICAL_VALUES["occupation"][
            (index + (rng.random() < 0.2)) % 5
        ],
    }


def _generate_financials(rng):
    numeric_values = {
        name: str(
            rng.randint(-3, 60)
            if dtype == "int"
            else round(rng.lognormvariate(7, 2), 2)
        )
        for name, dtype in FINANCIALS.parsed.items()
    }
    return numeric_values | {
        name: rng.choice(values)
        for name, values in _CATEGORICAL_VALUES.items()
        if name in FINANCIALS.types
    }


def _inject_dirty_data(rng, rows, feed, corruption_rate):
    """Corrupt values with probability ``corruption_rate`` and add both exact and conflicting duplicate rows."""

    def maybe_corrupt(name, value):
        if rng.random() >= corruption_rate:
            return value
        edge_cases = {
            "int": EDGE_CASE_NUMBERS,
            "float": EDGE_CASE_NUMBERS,
            "date": EDGE_CASE_DATES,
            "string": EDGE_CASE_STRINGS,
        }[feed.types[name]]
        return rng.choice(EDGE_CASE_IDS if name.endswith("_id") else edge_cases)

    with_duplicates = rows + rng.sample(rows, len(rows) // 8)
    dirty_rows = [
        {name: maybe_corrupt(name, value) for name, value in row.items()}
        for row in with_duplicates
    ]
    output_rows = dirty_rows + rng.sample(dirty_rows, len(dirty_rows) // 20)
    rng.shuffle(output_rows)
    return output_rows


def _generate_resends(rng, rows):
    resends = []
    for index, row in enumerate(rows + rng.sample(rows, len(rows) // 2)):
        received_at = datetime(2024, 1, 1, 23, 30) + timedelta(
            days=rng.randrange(3) * 40
        )
        metadata = {
            "resend_id": index,
            "received_at": received_at,
            "withdrawn": rng.choice([True, False, False, None]),
        }
        resends.append(
            row
            | metadata
            | rng.choice([{}, {"balance": "1.5"}, {"loan_id": f"L9{index}"}])
        )
    output_rows = resends + rng.sample(resends, len(resends) // 5)
    rng.shuffle(output_rows)
    return output_rows


def _generate_landing_lines(rng):
    lines = [{"file_name": "headless.csv", "line_no": 2, "line": "a,b"}]
    lines.append(
        {"file_name": "only_header.csv", "line_no": 1, "line": _CSV_HEADERS[0]}
    )
    for index, header in enumerate(_CSV_HEADERS):
        field_counts = rng.choices([1, 5, 6, 6, 6, 7, 8], k=200 // (index + 1))
        records = [
            ",".join(rng.choices(_CSV_FIELDS, k=num_fields))
            for num_fields in field_counts
        ]
        content = [
            header,
            *records,
            "",
            None,
            header,
            records[0],
            '"' + 'x""' * 20_000 + '",',
        ]
        lines += [
            {"file_name": f"in/{index}.csv", "line_no": n, "line": line}
            for n, line in enumerate(content, 1)
        ]
    return lines


def add_second_delivery(tables):
    """Add a second extract of each feed, with rows reversed and one type of change in each of five months."""
    second_delivery = {}
    for index, feed in enumerate(FEEDS):
        (
            deleted_month,
            duplicated_month,
            corrected_month,
            reformatted_month,
            new_column_month,
        ) = MONTHS[4 + 5 * index : 9 + 5 * index]
        rows = tables[feed.delivered_as][::-1]
        changes = {
            corrected_month: {list(feed.raw)[2]: "77"},
            reformatted_month: {"snapshot_date": f" {reformatted_month} 00:00:00"},
            new_column_month: {"desk": "north"},
        }
        updated_rows = [
            row | changes.get(row["snapshot_date"], {})
            for row in rows
            if row["snapshot_date"] != deleted_month
        ]
        second_delivery[f"{feed.delivered_as}_second"] = (
            updated_rows
            + [row for row in rows if row["snapshot_date"] == duplicated_month][:2]
        )
    return tables | second_delivery
