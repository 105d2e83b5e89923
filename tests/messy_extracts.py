"""Synthetic extracts full of edge cases: nulls, ties, whitespace padding and duplicates.

Values have very low cardinality, so key collisions are frequent, and each table is skewed so that
one key holds about a third of its rows. All people and products are fictional.
"""

import random
from datetime import UTC, date, datetime, timedelta

from starloom import schemas


class _MessyDataGenerator:
    def __init__(self, seed):
        self.rng = random.Random(seed)

    def pick(self, *values):
        return self.rng.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.rng.random() < 0.8 else self.pick(None, *edge_cases)

    def number(self, max_value):
        return 1 if self.rng.random() < 1 / 3 else self.rng.randint(2, max_value)

    def spelled(self, key):
        return self.mostly(key, key.lower(), f"{key} ", f" {key}", f"{key}\t", "", " ")

    def customer_number(self):
        return f"KU{self.rng.randint(1, 60)}"

    def customer(self):
        dates = (
            None,
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 6, 30),
            date(2025, 7, 1),
        )
        return (
            self.mostly(self.number(80), 2**40, -3),
            self.spelled(self.customer_number()),
            self.mostly(
                self.pick("Zoé", "Zoe", " ZOÉ ", "Мор"), "", " ", "Zo😀", "\tZoe"
            ),
            self.mostly(self.pick("Lind", "Lindt ", "Lund"), "", "L"),
            self.pick("S", "m ", "Single", None),
            self.pick("F", " m", "Female", None, None),
            self.pick(*dates),
        )

    def product(self):
        key = f"{self.pick('AA-BB', 'AA-BB', 'CC-DD', 'EE-FF')}-P{self.number(14)}"
        dates = (
            None,
            date(1000, 1, 1),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 2, 10),
        )
        return (
            self.mostly(self.rng.randint(1, 4), 2**40),
            self.spelled(key),
            self.pick("Tent", " Tent", "Écru", None),
            self.pick(None, 0.0, -2.5, 7.25),
            self.pick("M", "r ", "T", "Z", None),
            self.pick(*dates),
            self.pick(*dates),
        )

    def sale(self):
        def random_yyyymmdd():
            month = self.pick(20240100, 20241200, 20250100, 20250200, 20250800)
            valid = month + self.pick(1, 9, 28)
            return self.mostly(
                valid, 0, -2025011, 2025011, 20250230, 202501011, 15821010, 90001231
            )

        customer_id = self.number(90)
        edge_case_ids = (
            f" 0{customer_id} ",
            f"{customer_id}.0",
            "9" * 20,
            "-3",
            f"{2**40}",
        )
        quantity = self.pick(1, 2, 3)
        price = self.rng.randint(20, 90) / 4
        return (
            self.spelled(f"ON{self.number(150)}"),
            self.spelled(f"P{self.number(16)}"),
            self.mostly(f"{customer_id}", *edge_case_ids),
            random_yyyymmdd(),
            random_yyyymmdd(),
            random_yyyymmdd(),
            self.mostly(quantity * price, 0.0, -0.0, -4.0, 1.5),
            self.mostly(quantity, 0, -1, 2**31 - 1),
            self.mostly(price, 0.0, -price, price * 100),
        )

    def resend(self):
        sent_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            seconds=self.pick(-1, 0, 900_000)
        )
        return (
            *self.sale(),
            self.mostly(sent_at, datetime(1969, 12, 31, 23, tzinfo=UTC)),
        )

    def demographic(self):
        edge_case_dates = (
            date(1900, 1, 1),
            date(1924, 1, 1),
            date(2026, 1, 1),
            date(2026, 1, 2),
        )
        return (
            self.spelled(
                self.pick("NAS", "nas", "", "NASNAS") + self.customer_number()
            ),
            self.mostly(
                self.pick(date(1986, 1, 1), date(1986, 1, 2)), *edge_case_dates
            ),
            self.pick("F", "male ", "?", None),
        )

    def location(self):
        number = self.customer_number().replace("KU", self.pick("KU-", "K-U-", "KU–"))
        return self.spelled(number), self.pick(
            "DE", " us", "France", "france", "日本", " ", None
        )

    def category(self):
        return (
            self.spelled(self.pick("AA_BB", "CC_DD")),
            self.pick("Camp", "Wear", None),
            self.pick("Tents", "Capes", "Mats", None),
            self.pick("Yes", "No"),
        )

    def rows(self, row_factory, count):
        records = [row_factory() for _ in range(count)]
        return (
            records
            + self.rng.choices(records, k=count // 10)
            + records[:1] * (count // 10)
        )

    def csv_lines(self, feed, row_factory, num_malformed):
        def to_csv(row):
            return ",".join("" if value is None else str(value) for value in row)

        header = ",".join(schemas.BRONZE[feed].names)
        malformed_lines = [
            self.pick(
                " ", to_csv(row_factory()) + ",", "x" * 60 + to_csv(row_factory())
            )
            for _ in range(num_malformed)
        ]
        body = [*map(to_csv, self.rows(row_factory, 30)), *malformed_lines, header, ""]
        line_end = self.pick("", "\r")
        return [text + line_end for text in [header, *self.rng.sample(body, len(body))]]


def generate_messy_tables(seed):
    """Generate the rows of every extract, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    feed_specs = {
        schemas.CUSTOMERS: (generator.customer, 250),
        schemas.PRODUCTS: (generator.product, 150),
        schemas.SALES: (generator.sale, 1200),
        schemas.DEMOGRAPHICS: (generator.demographic, 120),
        schemas.LOCATIONS: (generator.location, 100),
        schemas.CATEGORIES: (generator.category, 7),
    }
    tables = {
        feed: generator.rows(row_factory, count)
        for feed, (row_factory, count) in feed_specs.items()
    }
    tables[schemas.RESENDS] = generator.rows(generator.resend, 200)
    tables[schemas.FEED_LINES] = [
        (date(2025, month, 28), feed, file_no, line_no, text)
        for month in (10, 11, 12)
        for feed, (row_factory, _) in feed_specs.items()
        for file_no in (1, 2)
        for num_malformed in [
            11 if (month, feed, file_no) == (12, schemas.LOCATIONS, 2) else 6
        ]
        for line_no, text in enumerate(
            generator.csv_lines(feed, row_factory, num_malformed), 1
        )
    ] + [(date(2025, 12, 28), "unknown_feed", 1, 2, "a,b")]
    return tables
