"""Generate a small, fully synthetic book of edge cases and malformed data for tests.

The data is skewed: one agreement, one customer and one group of duplicates each account for about a third of
the rows in their tables. Values sit on rule boundaries, and every nullable column is frequently null.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq

from tenorbook.sources.book import SCHEMAS
from tenorbook.sources.export_files import HEADER
from tests.helpers import arrow_table

ASSET_TYPES = (
    ["CAR"] * 6
    + ["FLEET"] * 4
    + ["car", "CAR ", "", "A/B, 5% & =", "__HIVE_DEFAULT_PARTITION__", "Ü" * 300]
)
CURRENCIES = ["EUR"] * 8 + ["eur", "GBP", "gbp", "USD", "CZK", " EUR", "€", ""]
STATUSES = (
    ["active"] * 7
    + ["ACTIVE"] * 3
    + ["closed", "Closed", "Defaulted", "active ", "RÉSILIÉ", 'see "x" <b>\n😀']
)
AMOUNTS = [
    "100",
    "100",
    "100",
    "250.50",
    "33.33",
    "0.01",
    "0",
    "-40",
    "1000",
    "1000.01",
    "9.99",
    "9999999999.99",
]
EDGE_CASE_DATES = [
    "",
    " ",
    "tbc",
    "0000-00-00",
    "0000-01-01",
    "2023-02-30",
    "2024-02-29",
    "2024-1-5",
    "2024-01-05 junk",
    "202401",
    "2024-01-05T24:00",
    "2024-01-05 10:15:60",
    "2024-01-05T23:59:59.999999-05:00",
    "2024-01-05 10:15Z",
    "2024-01-05Z",
    "2024-01-05 10:15:00.1234567",
    "2024-01-05\n",
    "\t2024-01-05",
    "13/13/2024",
    "4/4/2024",
    "30/2/2024",
    "0/1/2024",
    "5 March 2024",
    "Sept 5, 2024",
    "MAY 5, 2024",
    "31 apr 2024",
    "20241301",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "٢٠٢٤-٠١-٠٥",
]
DATE_FORMATS = ["%Y-%m-%d"] * 5 + [
    " %Y-%m-%d ",
    "%Y-%m-%dT08:30:00",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%Y%m%d",
    "%d %b %Y",
    "%B %d, %Y",
]
NUMERIC_STRINGS = [
    "12.50",
    "-3",
    " 7. ",
    "+.5",
    "1e3",
    "2.5E-2",
    "0.005",
    "0.015",
    "-0.125",
    "0.0050001",
    "9999999999.995",
    "1e16",
    "-0.0",
    "",
    "NaN",
    "Infinity",
    "12,50",
    "(3.00)",
    "9.10D",
    "0x10",
    "1 000",
    "1e",
    ".",
    "1\t",
]
NAMES = [
    "Varnel Quarries",
    "varnel  quarries",
    " VARNEL\tQuarries\n",
    "Varnel Quarrie",
    "Varnel Quarriez",
    "Varnell Quarries",
    "Várnel Quarries",
    "Vranel Quarries",
    "NA",
    "",
    " ",
    "short",
    'a "b", c\\',
    "<i>&amp;'</i>",
    "one\r\ntwo\rthree",
    "#1",
    "\U0001f600 haulage",
    "Ａ haulage",
    "x" * 130,
    "x" * 129,
    "x" * 64 + "y" + "x" * 65,
]


class _EdgeCaseBookGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.customer_ids = ["CU-000000001", "", "UNKNOWN", "c 2"] + [
            f"C{i}" for i in range(56)
        ]
        self.agreement_ids = ["HOT", "", "A" * 21] + [f"A{i}" for i in range(150)]

    def pick(self, choices, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else self.random.choice(choices)

    def key(self, ids, null_rate: float = 0.08):
        return (
            ids[0]
            if self.random.random() < 1 / 3
            else self.pick([*ids, "stray", "STRAY"], null_rate)
        )

    def day(self, years=range(2022, 2026), null_rate: float = 0.05):
        month_start = dt.date(self.random.choice(years), self.random.randint(1, 12), 1)
        return self.pick(
            [month_start + dt.timedelta(self.random.choice([-2, -1, 0, 0, 1, 14]))],
            null_rate,
        )

    def moment(self, null_rate: float = 0.0):
        hours = self.random.randrange(0, 184 * 24, 72) + self.random.choice(
            [0, 0, 0, 1, 23.5]
        )
        return self.pick(
            [dt.datetime(2025, 7, 1) + dt.timedelta(hours=hours)], null_rate
        )

    def date_text(self, date):
        if date is None or self.random.random() < 0.25:
            return self.pick(EDGE_CASE_DATES)
        return date.strftime(self.random.choice(DATE_FORMATS))

    def agreement(self, agreement_id):
        term_dates = self.day(range(2021, 2027)), self.day(range(2022, 2029))
        attributes = self.pick(AMOUNTS), self.pick(CURRENCIES), self.pick(STATUSES)
        return [
            agreement_id,
            self.key(self.customer_ids),
            self.pick(ASSET_TYPES),
            *term_dates,
            *attributes,
        ]

    def raw(self, agreement):
        return [*agreement[:3], *map(self.date_text, agreement[3:5]), *agreement[5:]]

    def with_copies(self, records):
        duplicates = self.random.choices(records, k=len(records) // 10) + [
            records[0]
        ] * (len(records) // 2)
        return self.random.sample(records + duplicates, len(records) + len(duplicates))

    def export_line(self, raw_row):
        def format_field(value):
            text = (
                self.pick(["", "NA", "#N/A", "null"], 0)
                if value is None
                else value.replace("\n", " ")
            )
            needs_quotes = "," in text or '"' in text or self.random.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        line = ",".join(
            map(
                format_field,
                [*raw_row[:5], self.pick(NUMERIC_STRINGS + AMOUNTS), *raw_row[6:]],
            )
        )
        truncated = line[: self.random.randrange(len(line))]
        malformed_lines = [
            truncated,
            line + ",",
            line + ',"',
            '"a"b,' + line[-5:],
            "",
            "  ",
            HEADER,
            ",",
        ]
        return self.random.choice([line] * 16 + malformed_lines)

    def change(self, change_id):
        row = self.raw(self.agreement(self.key(self.agreement_ids[:40], 0)))
        is_deleted = self.random.random() < 0.15
        if self.random.random() < 0.4:
            row[1], row[5], row[7] = (
                "C1",
                None,
                self.random.choice(["active", "ACTIVE"]),
            )
        row = [row[0], *[None] * 7] if is_deleted else row
        changed_at = self.moment()
        received_at = self.moment().replace(month=self.random.choice([7, 10, 12]))
        return [change_id, *row, is_deleted, changed_at, received_at]

    def book(self) -> dict[str, list]:
        pick = self.pick
        pick_key = self.key
        late_flags = [True, True, False]
        agreements = [
            self.agreement(agreement_id) for agreement_id in self.agreement_ids
        ]
        hot_key_dates = dt.date(2023, 1, 31), dt.date(2027, 2, 28)
        agreements[0] = [
            "HOT",
            "CU-000000001",
            "FLEET",
            *hot_key_dates,
            "500",
            "EUR",
            "ACTIVE",
        ]
        raw_rows = [
            self.raw(row)
            for row in agreements[20:]
            + [self.agreement(pick_key(self.agreement_ids)) for _ in range(90)]
        ]
        payments = [
            [
                2**62 - i,
                pick_key(self.agreement_ids[:90]),
                self.day(range(2022, 2027)),
                pick(AMOUNTS[:-1]),
                pick(late_flags),
            ]
            for i in range(1500)
        ]
        payments += [
            [i, "HOT", dt.date(2025, 3, 1), "100", pick(late_flags)]
            for i in range(-200, 200)
        ]
        feed = [
            [
                2**62 - i,
                pick_key(self.agreement_ids[:40]),
                self.moment(0.05),
                pick(AMOUNTS),
                pick(late_flags),
                self.moment(),
            ]
            for i in range(1300, 1800)
        ]
        feed += [
            [*row[:2], row[2] and row[2].isoformat(), *row[3:], self.moment()]
            for row in payments[:50]
        ]
        rows_per_file = {
            "big file+1.csv": 300,
            "50%=ü.csv": 40,
            "007": 5,
            "only_header.csv": 0,
        }
        chain = [
            (f"C{i}", f"C{i + 1}", link_type)
            for i in range(20, 54)
            for link_type in ("OWNER", "GUARANTOR")
        ]
        link_types = ["OWNER", "GUARANTOR", "GUARANTOR", "owner"]
        links = [
            (
                pick(self.customer_ids[:26]),
                pick_key(self.customer_ids[:26]),
                pick(link_types),
            )
            for _ in range(70)
        ]
        links += [
            *chain,
            ("C1", "C2", "OWNER"),
            ("C2", "C1", "OWNER"),
            ("C3", "C1", "OWNER"),
        ]
        rate_dates = {self.day(range(2023, 2027), 0) for _ in range(40)}
        countries = ["DEU", "DEU", "deu", ""]
        segments = ["CORPORATE", "CORPORATE", "SME", "corporate"]
        return {
            "customers": [
                [customer_id, pick(countries, 0.3), pick(segments)]
                for customer_id in self.customer_ids
            ],
            "agreements": agreements,
            "raw_agreements": self.with_copies(raw_rows),
            "agreement_export_lines": [
                [
                    file_name,
                    line_no,
                    self.export_line(pick(raw_rows, 0)) if line_no > 1 else HEADER,
                ]
                for file_name, row_count in rows_per_file.items()
                for line_no in range(1, row_count + 2)
            ],
            "payments": payments,
            "payment_feed": self.with_copies(feed),
            "agreement_changes": self.with_copies(
                [self.change(change_id) for change_id in range(300)]
            ),
            "customer_accounts": self.with_copies(
                [
                    [pick_key(self.customer_ids), pick(NAMES), pick(NUMERIC_STRINGS)]
                    for _ in range(150)
                ]
            ),
            "customer_links": [[link_id, *link] for link_id, link in enumerate(links)],
            "exchange_rates": [
                [rate_date, currency, pick(["1.123455", "0.5", "0.000001"], 0.3)]
                for rate_date in sorted(rate_dates)
                for currency in ("GBP", "USD", "gbp", "EUR")
            ],
        }


def write_book(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every book table as Parquet, using an empty table for any not in `tables`."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_book(output_dir: Path, seed: int = 7) -> str:
    return write_book(output_dir, _EdgeCaseBookGenerator(seed).book())
