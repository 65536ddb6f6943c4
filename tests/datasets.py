"""Source datasets for the tests. All people, contact details and figures are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar.functions.money import MONEY
from tallystar.sources.catalog import SCHEMAS, TIME

Tables = dict[str, list[dict]]


def write_sources(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, records: Sequence[dict]) -> None:
    """Write one source table. Missing columns are null; amounts and timestamps may be strings."""
    parsers = {MONEY: Decimal, TIME: datetime.fromisoformat}
    values = {}
    for column in SCHEMAS[name]:
        parse = parsers.get(column.dataType, str)
        raw_values = [row.get(column.name) for row in records]
        values[column.name] = [
            parse(v) if isinstance(v, str) else v for v in raw_values
        ]
    pq.write_table(pa.table(values, to_arrow_schema(SCHEMAS[name])), path)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def film_stores(*countries: str | None) -> Tables:
    """Build film tables where staff, store, inventory, rental and address n map to country n."""
    ids = [(n, n) for n in range(1, len(countries) + 1)]
    return {
        "film_country": rows("country_id country", *enumerate(countries, start=1)),
        "film_city": rows("city_id country_id", *ids),
        "film_address": rows("address_id city_id", *ids),
        "film_store": rows("store_id address_id", *ids),
        "film_staff": rows("staff_id store_id", *ids),
        "film_inventory": rows("inventory_id store_id", *ids),
        "film_rental": rows("rental_id inventory_id", *ids),
    }


def make_small_dataset() -> Tables:
    """Build a dataset small enough to calculate every expected result by hand."""
    return film_stores(
        "Canada", "Australia", "United States", "India", "Cote d'Ivoire"
    ) | {
        "film_customer": rows(
            "customer_id address_id", (1, 3), (2, 4), (3, 4), (4, 5), (5, 3)
        ),
        "film_payment": rows(
            "payment_id customer_id staff_id rental_id amount payment_date",
            (1, 1, 1, 1, "2.99", "2011-02-14 10:00:00"),
            (2, 1, 1, 1, "4.99", "2011-02-14 23:59:59"),
            (3, 2, 1, 2, "0.99", "2011-02-14 12:00:00"),
            (4, 3, 2, 2, "5.00", "2012-04-01 00:00:00"),
            (5, 4, 2, None, "3.00", "2012-12-31 09:00:00"),
            (6, 2, 1, 1, "7.50", "2013-03-31 18:00:00"),
            (7, 3, None, 1, "9.00", "2013-07-04 08:00:00"),
        ),
        "music_customers": rows(
            "customer_id country",
            *enumerate(
                ["USA", "Canada", "Brazil", "France", "USA", "Germany"], start=1
            ),
        ),
        "music_invoices": rows(
            "invoice_id customer_id invoice_date billing_country total",
            (1, 1, "2010-01-05", "USA", "20.00"),
            (2, 1, "2013-01-10", "USA", "1.98"),
            (3, 1, "2013-01-10", "USA", "3.96"),
            (4, 2, "2012-08-01", "Canada", "0.99"),
            (5, 3, "2011-11-11", "Brazil", "6.50"),
            (6, 4, "2013-05-05", "France", "2.50"),
            (7, 6, "2012-02-29", "Germany", "2.50"),
            (8, 4, "2013-06-06", "France", "4.00"),
        ),
        "music_invoice_items": rows(
            "invoice_line_id invoice_id quantity",
            (1, 1, 10),
            (2, 2, 1),
            (3, 2, 1),
            (4, 3, 1),
            (5, 3, 3),
            (6, 4, 1),
            (7, 5, 5),
            (8, 6, 2),
            (9, 7, 2),
        ),
    }


# Deliberately dirty values: case variants, padding, misspellings and decomposed Unicode.
EDGE_CASE_COUNTRIES = [
    *["USA"] * 6,
    *["usa", " USA ", "U.S.A.", "United States", "UAS"],
    *["Éire", "E\u0301ire", "Éir", "O'Land", "\U0001f30d Isle", "Ｚone", "Тарвия"],
    *["Long" * 26, " ", "", None],
]
EDGE_CASE_AMOUNTS = [
    "0.0050",
    "0.0150",
    "-0.0050",
    "0",
    "0.50",
    "1.50",
    "2.50",
    "-2.50",
    "1200",
    None,
]
INVALID_DATES = [
    "",
    "unknown",
    "02/03/2023",
    "2023-02-30",
    "0000-01-01",
    "2023-1-5",
    " 2023-01-05",
]
EDGE_CASE_EMAILS = [
    None,
    "",
    "n/a",
    " P1@SHOP.EXAMPLE ",
    *(f"p{n}@shop.example" for n in range(25)),
]
EDGE_CASE_PHONES = [
    None,
    "",
    "0",
    "123-456",
    "(999) 000-0001",
    *(f"999000000{n}" for n in range(25)),
]
EDGE_CASE_NAMES = [None, "", "-", "Ann", "ANN", "Ánn", "Nan", "Anne", "Bo", "Bø"]


def make_edge_case_dataset(seed: int) -> Tables:
    """Generate random tables with nulls, orphan keys, duplicates, ties and rounding edge cases."""
    choice = random.Random(seed).choice
    quarter_starts = [
        datetime(year, m, 1) for year in (2019, 2022, 2023, 2024) for m in (1, 4, 10)
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(days=1),
        timedelta(days=40),
    ]

    def random_timestamp() -> datetime | None:
        return choice(
            [None, *(start + offset for start in quarter_starts for offset in offsets)]
        )

    def random_date_string() -> str | None:
        ts = choice(quarter_starts) + choice(offsets)
        return choice(
            [
                None,
                choice(INVALID_DATES),
                *[str(ts), ts.isoformat(), str(ts.date())] * 3,
            ]
        )

    def fk(n_parents: int):
        return lambda: choice(
            [None, -7, *range(n_parents), *range(n_parents), *[0] * (n_parents // 2)]
        )

    def one_of(values: Sequence):
        return lambda: choice(values)

    def make_table(name: str, n_rows: int, n_duplicates: int = 0, **columns) -> Tables:
        records = [
            {
                SCHEMAS[name].names[0]: n,
                **{column: generate() for column, generate in columns.items()},
            }
            for n in range(n_rows)
        ]
        return {name: records + [choice(records[:20]) for _ in range(n_duplicates)]}

    amount = one_of(EDGE_CASE_AMOUNTS)
    country = one_of(EDGE_CASE_COUNTRIES)
    person_columns = {
        "first_name": one_of(EDGE_CASE_NAMES),
        "last_name": one_of(EDGE_CASE_NAMES),
        "email": one_of(EDGE_CASE_EMAILS),
        "phone": one_of(EDGE_CASE_PHONES),
    }
    double = one_of(
        [1.00005, -1.00005, 2.9, -2.9, 40.0, float("nan"), float("-inf"), None]
    )
    return (
        make_table("film_country", 14, country=country)
        | make_table("film_city", 20, country_id=fk(14))
        | make_table(
            "film_address",
            30,
            city_id=fk(20),
            street=one_of([None, "", 'a\n"b"\0', "ü"]),
        )
        | make_table("film_store", 16, address_id=fk(30))
        | make_table("film_staff", 24, store_id=fk(16))
        | make_table("film_inventory", 30, store_id=fk(16))
        | make_table(
            "film_rental",
            40,
            inventory_id=fk(30),
            customer_id=fk(40),
            rental_date=random_timestamp,
        )
        | make_table("film_customer", 40, address_id=fk(30), **person_columns)
        | make_table(
            "film_payment",
            900,
            n_duplicates=60,
            customer_id=fk(36),
            staff_id=fk(24),
            rental_id=fk(40),
            amount=amount,
            payment_date=random_timestamp,
            last_update=random_timestamp,
        )
        | make_table("music_customers", 30, country=country, **person_columns)
        | make_table(
            "music_invoices",
            300,
            customer_id=fk(27),
            invoice_date=random_date_string,
            billing_country=country,
            total=amount,
            last_update=random_timestamp,
        )
        | make_table(
            "music_invoice_items",
            700,
            n_duplicates=40,
            invoice_id=fk(300),
            unit_price=amount,
            quantity=one_of([1, 1, 2, 0, -1, None]),
        )
        | make_table("nation", 6, n_name=country)
        | make_table("customer", 12, c_nationkey=fk(6))
        | make_table(
            "orders",
            60,
            o_custkey=fk(12),
            o_totalprice=double,
            o_orderdate=random_timestamp,
        )
        | make_table("lineitem", 120, l_orderkey=one_of(range(70)), l_quantity=double)
    )
