"""Generate small edge-case tables that satisfy only the guaranteed key constraints.

Values are sampled from short lists to produce duplicate ids, sale key collisions, tied and boundary
timestamps, and skew (one customer has a third of the rows). All names and corrupted text are
synthetic.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tallyhouse.schemas import FEEDS, Feed
from tests.support import build_calendar_rows

BATCH_DATES = [date(2025, 12, day) for day in (22, 23, 29, 30, 30, 31)] + [
    date(2026, 1, day) for day in (2, 6, 13)
]
MISSING_DAYS = {date(2024, 12, 24), date(2025, 12, 31), date(2026, 1, 13)}
EXPORT_DAYS = [
    date(2024, 12, 31),
    date(2025, 3, 30),
    date(2025, 12, 22),
    date(2025, 12, 30),
    *sorted(MISSING_DAYS),
]
FAR_DAYS = [
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2027, 1, 1),
    date(2035, 12, 30),
]
SALE_DAYS = [
    date(2024, 11, 4) + timedelta(days=days)
    for days in (0, 1, 8, 9, 27, 50, 56, 57, 57, 58, 85, 132, 133)
]
MINUTES = [0, 30, 60, 90.5, 120, 150, 151, 1410, 1439.99]

NAMES = [
    "Alder",
    "Alder",
    "Alder",
    "alder",
    "Alder ",
    "Ольха",
    "Zoë",
    "Zoë",
    'a,"b"\\',
    "",
    "😀" * 100,
    "ｚ",
]
STATUSES = (
    ["shipped"] * 8
    + ["refunded"] * 4
    + ["Refunded", "refunded ", "cancelled", "", "s" * 15, "s" * 16]
)
AMOUNTS = [
    "10.00",
    "10.00",
    "2.50",
    "0.50",
    "1.25",
    "7.49",
    "120.00",
    "0.00",
    "-2.50",
    "99999999.99",
]
QUANTITIES = [1, 1, 1, 2, 3, 0, -1, 10**6]
CORRUPT_FIELDS = [
    "3.0",
    "3.5",
    " 1",
    "1e3",
    "x",
    "9" * 20,
    "2025-02-30",
    "2025-12-30",
    "1.005",
    "-1.005",
    "2147483648",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    calendar = [
        {**day, "date_id": 7 * (800_000 - day["date_actual"].toordinal())}
        for day in build_calendar_rows(date(2024, 1, 1), date(2026, 12, 31))
    ]
    date_ids = {day["date_actual"]: day["date_id"] for day in calendar}
    sales = (
        rng.sale(date_ids[rng.choice(SALE_DAYS + BATCH_DATES[:4])]) for _ in range(500)
    )
    sales_by_key = {
        (row["date_id"], row["item_id"], row["customer_id"], row["city_id"]): row
        for row in sales
    }
    return {
        "user_order_log": rng.numbered([rng.order(None) for _ in range(600)]),
        "user_order_log_inc": rng.numbered(
            [rng.order(rng.choice(BATCH_DATES)) for _ in range(700)]
        ),
        "user_activity_log": rng.numbered(
            [rng.action(rng.choice([None, None, *BATCH_DATES])) for _ in range(500)]
        ),
        "customer_research": [
            rng.research(rng.choice([None, *BATCH_DATES, *FAR_DAYS])) for _ in range(40)
        ]
        * 2,
        "price_log": [rng.price(None) for _ in range(14)] * 2,
        "csv_lines": rng.numbered(rng.csv_lines(), "line_id"),
        "d_calendar": [
            day for day in calendar if day["date_actual"] not in MISSING_DAYS
        ],
        "d_city": [
            {"city_id": city, "city_name": rng.name()} for city in (1, 1, 1, 1, 9)
        ],
        "d_customer": [
            {**rng.order(None), "customer_id": customer}
            for customer in (1, 2, 3, 5, 99)
        ],
        "d_item": [
            {"item_id": item, "item_name": rng.name()} for item in (1, 2, 4, 99)
        ],
        "f_sales": rng.numbered(list(sales_by_key.values()), "id"),
    }


class _RandomDataGenerator(Random):
    def maybe(self, values):
        return None if self.random() < 0.04 else self.choice(values)

    def name(self) -> str | None:
        return "n" * 101 if self.random() < 0.015 else self.maybe(NAMES)

    def uniq_id(self, max_length: int) -> str | None:
        base_id = f"id{self.randrange(900)}"
        return self.maybe(
            [base_id] * 20
            + [
                "often",
                "often",
                base_id.upper(),
                "",
                "é" * max_length,
                "é" * (max_length + 1),
            ]
        )

    def customer(self) -> int:
        return self.choice([1, self.randrange(-2, 30), self.randrange(-2, 8)])

    def time(self, batch_date: date | None) -> datetime | None:
        if self.random() < 0.03:
            day = self.choice(FAR_DAYS)
        elif batch_date is None:
            day = self.choice(EXPORT_DAYS)
        else:
            day = batch_date + timedelta(
                days=self.choice([0] * 15 + [-1, -3, -4, 3, 4])
            )
        return self.maybe(
            [
                datetime(day.year, day.month, day.day)
                + timedelta(minutes=self.choice(MINUTES))
            ]
        )

    def order(self, batch_date: date | None) -> dict:
        return {
            "batch_date": batch_date,
            "uniq_id": self.uniq_id(32),
            "date_time": self.time(batch_date),
            "city_id": self.maybe([1, 1, 1, 2, 2**40]),
            "customer_id": self.maybe([self.customer()]),
            "item_id": self.maybe([1, 1, 2, 2, 3, 4, 5, 0]),
            **{
                column: self.name()
                for column in ("city_name", "first_name", "last_name", "item_name")
            },
            "quantity": self.maybe(QUANTITIES),
            "payment_amount": self.maybe(AMOUNTS),
            "status": self.maybe(STATUSES),
        }

    def action(self, batch_date: date | None) -> dict:
        return {
            **self.order(batch_date),
            "uniq_id": self.uniq_id(100),
            "action_id": self.maybe([1, 2, 3]),
        }

    def research(self, batch_date: date | None) -> dict:
        return {
            "batch_date": batch_date,
            "date_id": self.time(batch_date),
            "category_id": self.maybe([1, 2]),
            "geo_id": self.maybe([1, 2, 77]),
            "sales_qty": self.maybe([0, 5, 2**31 - 1]),
            "sales_amt": self.maybe(AMOUNTS),
        }

    def price(self, batch_date: date | None) -> dict:
        return {
            "batch_date": batch_date,
            "name": self.name(),
            "price": self.maybe([0, 2, 10, 11, -(2**31)]),
        }

    def sale(self, date_id: int) -> dict:
        return {
            "date_id": date_id,
            "item_id": self.choice([1, 1, *range(9)]),
            "customer_id": self.customer(),
            "city_id": self.choice([1, 1, 2, 3]),
            "quantity": self.maybe(QUANTITIES),
            "payment_amount": self.maybe(AMOUNTS),
        }

    def csv_lines(self) -> list[dict]:
        lines = []
        for run_id, batch_date in [
            ("it's a", None),
            ("b/1", None),
            *zip("cdef", BATCH_DATES[2:], strict=False),
        ]:
            for feed, make_record in zip(
                FEEDS, (self.order, self.action, self.research, self.price), strict=True
            ):
                records = [
                    make_record(batch_date) for _ in range(self.choice([0, 50, 50, 50]))
                ]
                file_name = (
                    feed.export_file if batch_date is None else feed.increment_file
                )
                file_metadata = {
                    "run_id": run_id,
                    "batch_date": batch_date,
                    "file_name": file_name,
                }
                lines += [
                    {**file_metadata, "line_text": text}
                    for text in self.csv_file(feed, records)
                ]
        return [
            *lines,
            {"run_id": "c", "file_name": "notes.txt", "line_text": "not a feed"},
        ]

    def csv_file(self, feed: Feed, records: list[dict]) -> list[str]:
        columns, index = list(feed.columns), (
            [self.choice(["", "id", "uniq_id"])] if feed.has_index else []
        )
        if feed.has_header:
            missing_column = self.choice(["status", "quantity", "sales_qty", None])
            columns = [
                name for name in columns if name != missing_column
            ] + self.choice([[], ["note", "Note", "note"]])
            self.shuffle(columns)
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        header = [_format_csv_line(index + columns, quoting)] if feed.has_header else []
        lines = []
        for record in records:
            fields = [
                (
                    self.choice(CORRUPT_FIELDS)
                    if self.random() < 0.02
                    else record.get(name)
                )
                for name in columns
            ]
            line = _format_csv_line(index + fields, quoting)
            lines.append(
                self.choice(
                    [line] * 40 + ["", f"{line},", f'{line}"', f'"{line}', *header]
                )
            )
        return header + lines

    def numbered(self, rows: list[dict], column: str = "row_no") -> list[dict]:
        """Assign increasing, non-consecutive row numbers and return the rows in random order."""
        return self.sample(
            [{**row, column: 3 * index - 10} for index, row in enumerate(rows)],
            len(rows),
        )


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
