"""A small synthetic legacy dataset in which nearly every value is an edge case."""

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal

from resettle.sources.schemas import TABLE_SCHEMAS

TEXTS = [
    *(
        "",
        " ",
        "  ",
        " ",
        "\t",
        "N/A",
        "NULL",
        "-",
        "Ann",
        "ann",
        " Ann ",
        "A nn",
        "Bob",
        "Éva",
        "Éva",
    ),
    *(
        'say "hi"',
        '"',
        "back\\slash\\",
        "a,b",
        "two\nlines",
        "dos\r\nlines",
        "mac\r",
        "\U0001f600",
        "～",
        "x" * 5000,
    ),
    *("AB-123456", "ab 123456", "CD.654321", "cd654321", "12345", "EF777777"),
]
DATES = [
    date(1, 1, 1),
    date(1900, 1, 1),
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2020, 6, 30),
    date(9999, 12, 31),
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 17, 23, 59, 59, 999999),
    datetime(2024, 3, 18),
    datetime(2024, 3, 18, 0, 59, 59, 500000),
    datetime(2024, 3, 31, 2, 30),
]
IN_RANGE_AMOUNTS = {
    "double": [0.0, 0.5, 1.5, 2.5, -2.5, 2.7, 2147483647.25, -2147483648.5],
    "decimal(14,2)": [
        Decimal(text)
        for text in ("0", "0.5", "2.5", "-2.5", "1200.49", "2147483647.49")
    ],
}
OUT_OF_RANGE_AMOUNTS = {
    "double": [float("nan"), float("inf"), float("-inf"), 2147483647.5, 1e300],
    "decimal(14,2)": [
        Decimal("2147483647.5"),
        Decimal("-2147483648.5"),
        Decimal("999999999999.99"),
    ],
}
IDS = [-3, *range(45), 2**31, 2**40, 2**53 + 1, 2**62]
MODELS = [
    "res.company",
    "res.partner",
    "hr.job",
    "hr.department",
    "hr.employee",
    "hr.contract",
    "HR.Employee",
]
ATTACHMENT_OWNERS = [
    *[
        ("hr.employee", "image_1920"),
        ("employee.document", "name"),
        ("hr.contract", None),
    ]
    * 3,
    *[
        ("hr.employee", "image_128"),
        ("hr.employee", None),
        ("employee.document", None),
        ("hr.contract", "signed_copy"),
    ],
    *[
        ("HR.Contract", None),
        ("res.partner", "image_1920"),
        (None, None),
        (None, "name"),
    ],
]


def generate_edge_case_tables(seed):
    """Generate rows for every table. Only the keys are guaranteed valid, and company 1's amounts all fit in an int."""
    rng = random.Random(seed)
    values_by_type = {
        "bigint": IDS,
        "int": [-1, 0, 3],
        "string": TEXTS,
        "boolean": [True, True, False],
        "binary": [b""],
    }
    values_by_type |= {"date": DATES, "timestamp_ntz": TIMESTAMPS, **IN_RANGE_AMOUNTS}

    def sample_value(dtype):
        return None if rng.random() < 0.15 else rng.choice(values_by_type[dtype])

    def make_row(table, **overrides):
        values = {
            name: sample_value(dtype) for name, dtype in TABLE_SCHEMAS[table].items()
        }
        if "company_id" in values:
            values["company_id"] = rng.choice([1, 1, 1, 1, 1, 2, 99, None])
        return values | overrides

    def make_keyed_rows(table, **overrides):
        return [
            make_row(table, id=key, **overrides)
            for key in IDS
            if key in (1, 2) or rng.random() < 0.8
        ]

    tables = {
        name: make_keyed_rows(name)
        for name, columns in TABLE_SCHEMAS.items()
        if "id" in columns
    }
    tables["res_company"] = [make_row("res_company", id=key) for key in (1, 2, 5)]
    tables["target_records"] = [
        record
        for model in MODELS
        for record in make_keyed_rows("target_records", model=model)
    ]
    for name in ("emergency_contacts", "employee_references"):
        distinct_rows = [make_row(name) for _ in range(80)]
        tables[name] = distinct_rows + distinct_rows[:10]
    for contract in tables["hr_contract"]:
        if contract["company_id"] != 1 and rng.random() < 0.6:
            amount_column = rng.choice(
                ["wage", "site_lunch_allowance", "transportation", "second_shift"]
            )
            contract[amount_column] = rng.choice(
                OUT_OF_RANGE_AMOUNTS[TABLE_SCHEMAS["hr_contract"][amount_column]]
            )

    contents = [
        rng.randbytes(size) for size in (0, 1, 2, 3, 56, 57, 58, 114, 115, 3000)
    ]
    files = {f"ab/{hashlib.sha1(content).hexdigest()}": content for content in contents}
    files |= {
        "ab/_hidden": b"h",
        "ab/.dot": b"d",
        "cd/damaged.gz": b"?",
        "cd/empty": b"",
        "../outside": b"o",
        "": b"e",
    }
    tables["filestore"] = [
        {"store_fname": name, "content": content} for name, content in files.items()
    ]
    tables["filestore"].append({"store_fname": "ef/orphan", "content": b"!"})
    file_names = [
        *files,
        None,
        "ab/missing",
        "AB/_HIDDEN",
        "/etc/hostname",
        "ab/..",
        "ab/.dot\n",
        "a/b/c",
    ]
    tables["ir_attachment"] = [
        make_row(
            "ir_attachment",
            id=key,
            res_model=model,
            res_field=field,
            store_fname=rng.choice(file_names),
            file_size=size,
        )
        for key in range(-5, 300)
        for (model, field), size in [
            (rng.choice(ATTACHMENT_OWNERS), rng.choice([None, 0, 1, 57, 2**33]))
        ]
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
