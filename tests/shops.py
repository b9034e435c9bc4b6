"""Builders for small test shop datasets. All people, phones, emails and corrupted values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartwake.schemas import EXPORT_COLUMNS, INPUT_SCHEMAS

RUN_DATE = date(2024, 1, 16)
TO_FULL_WIDTH_DIGITS = str.maketrans("0123456789", "０１２３４５６７８９")
PADDING = [
    "",
    "",
    "",
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\n",
    "\N{EM SPACE} ",
]
MALFORMED_NUMBERS = [
    None,
    "",
    "nan",
    "inf",
    "12d",
    "0x10",
    "1,204",
    "1e400",
    "9" * 25,
    "４０",
    "-",
    ".",
    "1e",
    "HK$5",
]
MALFORMED_DATES = [
    None,
    "",
    "tbc",
    "2023-11-31",
    "2024-1-5",
    "2024-01/05",
    "05/01/2024",
    "0000-01-01",
    "20240105",
]
EXTREME_DATES = ["0001-01-08", "1582-10-10", "1969-12-31", "9999-01-01"]
NAMES = [
    "Ann One",
    "Bo Two",
    "陳大文",
    "Zoë Ünal",
    "İpek Işık",
    "ΝΙΚΟΣ",
    'Cy "C" Three, Jr',
    "Di  Four",
    "Test Account",
]
NOTES = [
    'said "later"',
    "two\nlines",
    "cr\rand\r\ncrlf",
    "back\\slash\\",
    '\\"',
    " padded ",
    "#1, really",
    "長" * 6000,
]


def make_member_id(number):
    return f"{0xABC000 + number:024x}"


def write_shop(folder, **tables):
    """Write all input tables as Parquet from lists of dicts. Omitted tables are empty and omitted fields are null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=200)
    return str(folder)


def drop_column(folder, table_name, column):
    path = f"{folder}/{table_name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)


class _DirtyDataGenerator(random.Random):
    """Sample values from small pools to force key collisions, and inject every kind of expected input corruption."""

    PEOPLE = 70

    def person(self):
        return 0 if self.random() < 0.15 else self.randrange(self.PEOPLE)

    def day(self, min_offset, max_offset):
        return RUN_DATE + timedelta(days=self.randint(min_offset, max_offset))

    def mostly(self, default, alternatives, probability=0.12):
        return self.choice(alternatives) if self.random() < probability else default

    def padded(self, text):
        return self.choice(PADDING) + text + self.choice(PADDING)

    def retyped(self, text):
        return self.mostly(
            self.padded(self.choice([text, text, text.upper(), text.lower()])),
            [None, "", " "],
        )

    def member_id(self, person):
        valid_id = make_member_id(person)
        return self.mostly(
            self.padded(valid_id),
            [None, "", " ", valid_id.upper(), valid_id[1:], "Grand total"],
            0.08,
        )

    def name(self, person):
        return self.retyped(
            NAMES[person] if person < len(NAMES) else f"Shopper {person // 2}"
        )

    def email(self, person):
        alternate_emails = ["shared@example.test", f"alt{person}@example.test"]
        return self.retyped(self.mostly(f"p{person}@example.test", alternate_emails))

    def phone(self, person):
        digits = (
            f"{self.mostly(person, [person + 1, person // 2]) * 1234567 % 10**8:08d}"
        )
        variants = [
            f"+852 {digits}",
            f"{digits[:4]}-{digits[4:]}",
            digits.translate(TO_FULL_WIDTH_DIGITS),
            f"{digits}.0",
            digits[1:],
        ]
        return self.mostly(
            self.padded(self.mostly(digits, variants, 0.2)),
            [None, "", " nan", "None", "NaN"],
        )

    def number(self, *values):
        value = self.choice(values)
        variants = [
            f"{value}.0",
            f"+{value}",
            f"{value}.004",
            f"{value}e0",
            f"{value}0E-1",
            f"-{value}",
            f"00{value}.",
        ]
        return self.mostly(
            self.padded(self.mostly(str(value), variants, 0.2)), MALFORMED_NUMBERS, 0.06
        )

    def spend(self):
        amounts = [
            "0",
            "0.004",
            "0.005",
            "$9,999.99",
            "HK$10,000",
            "49999.995",
            "HK$100,000.00",
            "-5",
            "US$5",
            None,
        ]
        return self.choice(amounts)

    def date_text(self, day):
        variants = [
            f"{day:%Y/%m/%d}",
            f"{day} 23:59:59",
            f"{day}T01",
            self.choice(EXTREME_DATES),
        ]
        return self.mostly(
            self.padded(self.mostly(str(day), variants, 0.2)), MALFORMED_DATES, 0.07
        )

    def visit(self):
        return {
            "user_id": self.member_id(self.person()),
            "stream_name": self.mostly(
                "demoshop web", [None, "DemoShop", "other", 'the "demoshop", outlet']
            ),
            "namespace_id": self.choice(["MEMBER_ID", "", None]),
            "event_count": self.number(4, 5, 7, 19, 20, 26, 39, 40, 40, 55, 300),
            "sessions": self.number(1, 2, 3),
            "avg_session_duration": self.number(1, 61),
            "purchase_revenue": self.number(*[0] * 9, 120),
            "transactions": self.number(*[0] * 12, 1),
            "active_users": self.number(1),
            "key_events": self.number(0, 1),
            "label": self.mostly(None, ["#note", "a, b", ""]),
        }

    def order(self):
        person = self.person()
        return {
            "order_date": self.date_text(
                self.mostly(self.day(-45, 3), [RUN_DATE, self.day(1, 3)], 0.2)
            ),
            "customer_name": self.name(self.mostly(person, [self.person()], 0.2)),
            "email": self.email(person),
            "amount": self.mostly(
                self.number(0, 80, 1250, 1234567), ["0.125", "-0.005", "19.995"]
            ),
            "status": self.retyped(
                self.mostly(
                    self.choice(["paid", "shipped"]), ["pending", "cancelled"], 0.2
                )
            ),
        }

    def customers(self):
        details = {}
        for day_offset in (-30, -23, -15, -8, 2):
            for person in [*range(self.PEOPLE - 16), 0, 0, 0, 5]:
                if person not in details or self.random() < 0.3:
                    details[person] = {
                        "full_name": self.name(person),
                        "email": self.email(person),
                        "contact_phone": self.phone(person),
                        "member_phone": self.mostly(None, [self.phone(person)], 0.5),
                        "recipient_phone": self.mostly(
                            None, [self.phone(person + 1)], 0.3
                        ),
                        "total_spend_raw": self.spend(),
                        "order_count": self.number(0, 3),
                    }
                if self.random() < 0.9:
                    key_fields = {
                        "snapshot_date": RUN_DATE + timedelta(days=day_offset),
                        "customer_id": self.member_id(person),
                    }
                    yield key_fields | details[person]

    def entry(self):
        person = self.person()
        day = self.mostly(self.day(-45, -11), [self.day(-10, 0)], 0.06)
        return {
            "send_date": self.date_text(self.mostly(day, [self.day(-45, 0)], 0.05)),
            "cooldown_until": self.date_text(day + timedelta(days=10)),
            "full_name": self.name(self.mostly(person, [self.person()], 0.2)),
            "phone": self.phone(person),
            "email": self.email(person),
            "tier": self.mostly(
                self.choice(["Tier A", "Tier B", "Tier C"]), [None, "", "tier a"]
            ),
            "customer_value": self.mostly(
                self.choice(["vip", "vip", "vip", "key", "prospect"]), [None, "VIP"]
            ),
            "event_count": self.number(5, 20, 40),
            "total_spend_raw": self.spend(),
            "customer_id": self.mostly(
                make_member_id(person % 3), [None, make_member_id(person)], 0.4
            ),
            "batch": self.mostly(
                f"{day:%d%b}_Batch1", [None, "", f"{day:%d%b}_Batch2"]
            ),
            "note": self.mostly(None, NOTES),
        }

    def opt_outs(self):
        for day_offset, num_columns in ((-28, 1), (-14, 2), (-6, 2), (-3, 2), (1, 1)):
            for _ in range(12):
                phone = self.mostly(self.phone(self.randrange(25)), ["opt-out list"])
                cells = (
                    self.mostly(("852", phone), [(phone, None)])
                    if num_columns == 2
                    else (phone, None)
                )
                yield {
                    "list_date": RUN_DATE + timedelta(days=day_offset),
                    "cell_a": cells[0],
                    "cell_b": cells[1],
                }

    def export_lines(self):
        files = [
            ("b.csv", 1, 60),
            ("B.csv", 1, 40),
            ("c.csv", 2, 70),
            ("d.csv", 3, 0),
            ("e.csv", 13, 60),
        ]
        for file_name, day_offset, num_rows in files:
            lines = ["# made up", "", '"# quoted, comment",x', "shifted,header"]
            for _ in range(num_rows):
                visit = self.visit()
                cells = [
                    *(visit[column] for column in EXPORT_COLUMNS),
                    "extra",
                    "more",
                ][: self.mostly(10, [4, 11, 13])]
                buffer = io.StringIO()
                csv.writer(
                    buffer, quoting=self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
                ).writerow(cells)
                record = buffer.getvalue().rstrip("\r\n").replace("\n", " ")
                lines.append(
                    self.mostly(record, ["", " ", "#", ",,,", '""', "shifted,header"])
                )
            for line_no, line in enumerate(lines, 1):
                metadata = {
                    "file_name": file_name,
                    "line_no": line_no,
                    "export_date": RUN_DATE + timedelta(days=day_offset),
                }
                yield metadata | {"line_text": line}

    def updates(self, orders):
        for update_id in range(200):
            order = self.choice(orders[:150]) | dict(
                self.sample(list(self.order().items()), self.choice([1, 1, 5]))
            )
            update = order | {
                "update_id": update_id,
                "order_id": self.mostly(order["order_id"], range(-20, -1), 0.2),
                "updated_at": datetime(
                    2024, 1, 20, self.randrange(3), tzinfo=timezone.utc
                ),
            }
            yield from [update] * self.mostly(1, [2])

    def events(self):
        for user_id in (1, 2, 3, None):
            # Daylight saving time starts during the first night in the tests' time zone.
            event_time = datetime(2024, 3, 9, 22)
            for event_id in range(300):
                gap_seconds = self.mostly(
                    self.choice([0, 0.5, 600, 1799, 1800]),
                    [1800.000001, 7200, 40_000, 200_000],
                    0.1,
                )
                event_time += timedelta(seconds=gap_seconds)
                yield {
                    "event_id": event_id,
                    "ts": self.mostly(event_time, [None], 0.02),
                    "user_id": user_id,
                    "event_type": self.mostly(
                        "view",
                        [
                            "signup",
                            "Purchase",
                            None,
                            "purchase" if user_id != 1 else "",
                        ],
                    ),
                    "value": self.mostly(
                        12.5,
                        [None, float("nan"), float("inf"), float("-inf"), -3.0],
                        0.5,
                    ),
                }

    def trial_row(self):
        ledger_entry = self.entry()
        return {
            name: ledger_entry[name]
            for name in ("customer_id", "email", "tier", "customer_value")
        } | {
            "trial_date": self.day(-45, 0),
            "event_count": self.mostly(self.randrange(60), [None, 10**15]),
            "held_out": self.mostly(self.random() < 0.4, [None]),
        }

    def numbered(self, id_column, rows):
        rows = list(rows)
        return [
            row | {id_column: row_id}
            for row, row_id in zip(rows, self.sample(range(3 * len(rows)), len(rows)))
        ]


def generate_messy_shop(seed):
    """Generate all input tables with dirty data covering most rules' edge cases and a shared account in every table."""
    generator = _DirtyDataGenerator(seed)
    export_dates = [
        RUN_DATE - timedelta(days=days_ago)
        for days_ago in (0, 0, 0, *range(1, 34))
        if days_ago != 9
    ]
    orders = generator.numbered("order_id", (generator.order() for _ in range(500)))
    visits = [
        generator.visit() | {"export_date": generator.choice(export_dates)}
        for _ in range(1800)
    ]
    return {
        "visitor_activity": generator.numbered(
            "row_id", [*visits, {"export_date": RUN_DATE + timedelta(days=2)}]
        ),
        "export_lines": sorted(
            generator.export_lines(), key=lambda _: generator.random()
        ),
        "customer_snapshots": generator.numbered("customer_row", generator.customers()),
        "member_profiles": [
            {
                "customer_id": make_member_id(person),
                "full_name": generator.name(person),
                "email": generator.email(person),
                "phone": generator.phone(generator.mostly(person, [60, 20], 0.3)),
                "order_count": generator.mostly(0, [None, 2], 0.3),
            }
            for person in range(20, _DirtyDataGenerator.PEOPLE - 2)
        ],
        "send_ledger": generator.numbered(
            "seq", [*(generator.entry() for _ in range(400)), {}]
        ),
        "opt_out_lists": list(generator.opt_outs()),
        "shop_orders": orders,
        "order_updates": list(generator.updates(orders)),
        "test_accounts": [
            {"account_name": name}
            for name in (" TEST account", "test account", "", None)
        ],
        "events": list(generator.events()),
        "trial_candidates": generator.numbered(
            "trial_id", (generator.trial_row() for _ in range(300))
        ),
        "trial_orders": generator.numbered(
            "order_id", (generator.order() for _ in range(400))
        ),
    }
