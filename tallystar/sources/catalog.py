"""Source table schemas and schema-validated access to the source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallystar.functions.money import MONEY
from tallystar.storage.files import SharedPath
from tallystar.storage.store import TableStore

WHOLE = LongType()
SMALL = IntegerType()
TEXT = StringType()
DAY, TIME = DateType(), TimestampNTZType()

_KINDS = {
    "integer": IntegralType,
    "decimal": DecimalType,
    "text": StringType,
    "timestamp": (TimestampNTZType, TimestampType),
}


def get_type_category(data_type: DataType) -> str:
    """Return ``integer``, ``decimal``, ``text`` or ``timestamp``, or else the Spark type name."""
    categories = (
        category for category, types in _KINDS.items() if isinstance(data_type, types)
    )
    return next(categories, data_type.simpleString())


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The first column of every table is its primary key.
FILM_TABLES = {
    "film_payment": columns(
        payment_id=WHOLE,
        customer_id=WHOLE,
        staff_id=WHOLE,
        rental_id=WHOLE,
        amount=MONEY,
        payment_date=TIME,
        last_update=TIME,
    ),
    "film_rental": columns(
        rental_id=WHOLE, inventory_id=WHOLE, customer_id=WHOLE, rental_date=TIME
    ),
    "film_inventory": columns(inventory_id=WHOLE, store_id=WHOLE, film_id=WHOLE),
    "film_customer": columns(
        customer_id=WHOLE,
        address_id=WHOLE,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
    ),
    "film_address": columns(
        address_id=WHOLE, city_id=WHOLE, street=TEXT, postal_code=TEXT
    ),
    "film_staff": columns(
        staff_id=WHOLE, store_id=WHOLE, first_name=TEXT, last_name=TEXT
    ),
    "film_store": columns(store_id=WHOLE, address_id=WHOLE),
    "film_city": columns(city_id=WHOLE, country_id=WHOLE, city=TEXT),
    "film_country": columns(country_id=WHOLE, country=TEXT),
}

MUSIC_TABLES = {
    "music_invoices": columns(
        invoice_id=WHOLE,
        customer_id=WHOLE,
        invoice_date=TEXT,
        billing_country=TEXT,
        total=MONEY,
        billing_address=TEXT,
        last_update=TIME,
    ),
    "music_invoice_items": columns(
        invoice_line_id=WHOLE,
        invoice_id=WHOLE,
        track_id=WHOLE,
        unit_price=MONEY,
        quantity=WHOLE,
    ),
    "music_customers": columns(
        customer_id=WHOLE,
        country=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        company=TEXT,
        email=TEXT,
        phone=TEXT,
    ),
}

# The optional order system. Only the columns that the mart needs are declared.
ORDER_TABLES = {
    "orders": columns(
        o_orderkey=WHOLE, o_custkey=WHOLE, o_totalprice=DoubleType(), o_orderdate=TIME
    ),
    "lineitem": columns(l_orderkey=WHOLE, l_quantity=DoubleType()),
    "customer": columns(c_custkey=WHOLE, c_nationkey=SMALL),
    "nation": columns(n_nationkey=SMALL, n_name=TEXT),
}

SYSTEMS = {"film": FILM_TABLES, "music": MUSIC_TABLES}
SOURCE_TABLES = [*FILM_TABLES, *MUSIC_TABLES]
SCHEMAS = FILM_TABLES | MUSIC_TABLES | ORDER_TABLES

# (child, parent) table pairs. Each foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = [
    ("film_payment", "film_customer"),
    ("film_payment", "film_staff"),
    ("film_payment", "film_rental"),
    ("film_rental", "film_inventory"),
    ("film_rental", "film_customer"),
    ("film_inventory", "film_store"),
    ("film_staff", "film_store"),
    ("film_store", "film_address"),
    ("film_customer", "film_address"),
    ("film_address", "film_city"),
    ("film_city", "film_country"),
    ("music_invoices", "music_customers"),
    ("music_invoice_items", "music_invoices"),
]


def id_column(table: str) -> str:
    """Return the name of a source table's primary key column."""
    return SCHEMAS[table].names[0]


class SourceSchemaError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


class Sources:
    """Source tables by name, each opened lazily and validated against its schema."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        reopen: Callable[[], Sources] | None = None,
    ):
        self._open_table = open_table
        self._reopen = reopen
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = _conform_to_schema(name, self._open_table(name))
        return self._opened[name]

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with some tables overridden, e.g. by a stream or an incoming batch."""
        return Sources(
            lambda name: tables[name] if name in tables else self[name],
            lambda: self.refreshed().replacing(**tables),
        )

    def refreshed(self) -> Sources:
        """Return reopened sources, since an opened table keeps its original file listing."""
        return self._reopen() if self._reopen else Sources(self._open_table)


class SourceFolder:
    """A directory with one ``<table>.parquet`` per table, or a store of imported tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._folder = SharedPath(spark, source_dir)
        self._imported = TableStore(spark, source_dir).latest()

    def table_names(self) -> list[str]:
        """List all available tables, including those without a declared schema."""
        parquet_tables = [
            name.removesuffix(".parquet") for name in self._folder.names("*.parquet")
        ]
        return sorted({*parquet_tables, *self._imported.tables})

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema.

        Applying the declared schema would hide missing columns, which Parquet reads as all nulls.
        """
        if name in self._imported:
            return self._imported.read(name)
        path = self._folder / f"{name}.parquet"
        if not path.exists():
            raise SourceSchemaError(f"table {name} is missing from {self._folder}")
        schema = _read_stored_schema(self._spark, str(path), path.fingerprint())
        return self._spark.read.schema(schema).parquet(str(path))


def open_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Open the source tables in a :class:`SourceFolder`."""
    return Sources(
        SourceFolder(spark, source_dir).read, partial(open_sources, spark, source_dir)
    )


@lru_cache(maxsize=256)
def _read_stored_schema(
    spark: SparkSession, location: str, fingerprint: tuple[int, int]
) -> StructType:
    """Read a Parquet schema, cached by fingerprint because reading a footer runs a Spark job."""
    return spark.read.parquet(location).schema


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate, select and cast the declared columns. Types may differ within a category."""
    expected_schema = SCHEMAS[name]
    if df.schema == expected_schema:
        return df
    actual_types = {field.name: field.dataType for field in df.schema}
    for column in expected_schema:
        expected = column.dataType
        actual = actual_types.get(column.name)
        if actual is None:
            raise SourceSchemaError(f"table {name} has no column {column.name}")
        if (
            get_type_category(actual) != get_type_category(expected)
            or getattr(actual, "scale", 0) > MONEY.scale
        ):
            raise SourceSchemaError(
                f"{name}.{column.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    return df.select(
        [df[c.name].cast(c.dataType).alias(c.name) for c in expected_schema]
    )
