"""Tests for reading, profiling and importing source tables."""

import shutil
import sqlite3
import tracemalloc
from collections import Counter
from contextlib import closing
from datetime import datetime
from decimal import Decimal
from os.path import getsize
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallystar.sources import inspection, queries, sqlite
from tallystar.sources.catalog import MUSIC_TABLES, SourceSchemaError, open_sources
from tests.compare import assert_same_rows, sql_rows

MUSIC_DDL = """
    CREATE TABLE invoices (
        InvoiceId INTEGER PRIMARY KEY, CustomerId INTEGER, InvoiceDate DATETIME, Remark TEXT,
        BillingCountry TEXT, Total NUMERIC(10, 2), BillingAddress TEXT, LastUpdate TEXT
    );
    CREATE TABLE invoice_items (InvoiceLineId, InvoiceId, TrackId, UnitPrice TEXT, Quantity);
    CREATE TABLE customers (
        CustomerId INTEGER PRIMARY KEY, Country, FirstName, LastName, Company, Email, Phone
    ) WITHOUT ROWID;
"""


def write_database(path, ddl=MUSIC_DDL, **tables):
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.executescript(ddl)
        for name, rows in tables.items():
            placeholders = ", ".join("?" * len(rows[0]))
            conn.executemany(f"INSERT INTO {name} VALUES ({placeholders})", rows)
    return str(path)


def test_rejects_missing_table_missing_column_and_type_mismatch(
    spark, small_dir, tmp_path
):
    staff = pq.read_table(f"{small_dir}/film_staff.parquet")
    stores = pq.read_table(f"{small_dir}/film_store.parquet")
    pq.write_table(staff.drop_columns("store_id"), tmp_path / "film_staff.parquet")
    mistyped_stores = stores.set_column(
        1, "address_id", stores["address_id"].cast("string")
    )
    pq.write_table(mistyped_stores, tmp_path / "film_store.parquet")

    sources = open_sources(spark, str(tmp_path))
    with pytest.raises(SourceSchemaError, match="film_payment is missing"):
        sources["film_payment"]
    with pytest.raises(SourceSchemaError, match="film_staff has no column store_id"):
        sources["film_staff"]
    with pytest.raises(SourceSchemaError, match="address_id is string, not bigint"):
        sources["film_store"]


def test_accepts_extra_columns_and_narrower_id_types(spark, small_sources):
    raw_df = spark.createDataFrame(
        [("x", 2, 1)], "note string, address_id int, store_id short"
    )
    stores_df = small_sources.replacing(film_store=raw_df)["film_store"]
    assert stores_df.dtypes == [("store_id", "bigint"), ("address_id", "bigint")]
    assert stores_df.collect() == [(1, 2)]


def test_profile_reports_missing_tables_instead_of_failing(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/film_store.parquet", tmp_path)
    df = queries.profile_sources(spark, str(tmp_path)).select(
        "table_name", "kind", "row_count"
    )
    profile_rows = set(df.collect())
    assert {
        ("film_payment", "missing", None),
        ("music_invoices", "missing", None),
    } < profile_rows
    assert ("film_store", "integer", 5) in profile_rows


def test_preview_returns_five_source_rows_per_table(spark, odd_dir):
    preview = Counter(map(tuple, queries.preview_sources(spark, odd_dir).collect()))
    source_rows = sql_rows(
        odd_dir,
        """SELECT 'film_payment', payment_id, customer_id, amount, last_update FROM film_payment
           UNION ALL
           SELECT 'music_invoices', invoice_id, customer_id, total, last_update
           FROM music_invoices""",
    )
    assert preview <= Counter(source_rows)
    assert Counter(row[0] for row in preview.elements()) == {
        "film_payment": 5,
        "music_invoices": 5,
    }


def test_sqlite_read_normalizes_column_names_and_preserves_values(spark, tmp_path):
    special_chars = 'Ünï "code"\nline\0\U0001f30d'
    path = write_database(
        tmp_path / "my music?.db",
        invoices=[
            (
                1,
                None,
                "2024-01-02 03:04:05",
                "x",
                "",
                1.98,
                special_chars,
                "2024-01-02T03:04:05.000001",
            ),
            (2**62, 2**53 + 1, None, "x", None, None, None, None),
        ],
        invoice_items=[(1, 1, 1, "99999999999999.9999", -1)],
        customers=[(1, " USA", None, None, None, None, 9990001)],
    )
    sources = sqlite.open_databases(spark, {"music": path})

    last_update = datetime(2024, 1, 2, 3, 4, 5, 1)
    assert_same_rows(
        sources["music_invoices"].collect(),
        [
            (
                1,
                None,
                "2024-01-02 03:04:05",
                "",
                Decimal("1.98"),
                special_chars,
                last_update,
            ),
            (2**62, 2**53 + 1, None, None, None, None, None),
        ],
    )
    assert sources["music_invoice_items"].first().unit_price == Decimal(
        "99999999999999.9999"
    )
    assert sources["music_customers"].collect() == [
        (1, " USA", None, None, None, None, "9990001")
    ]


def test_fractional_value_in_integer_column_raises_instead_of_truncating(
    spark, tmp_path
):
    valid_db = write_database(
        tmp_path / "whole.db", invoice_items=[(1, "7", 1, "1", 2.0)]
    )
    invalid_db = write_database(
        tmp_path / "broken.db", invoice_items=[(1, 7, 1, "1", 2.5)]
    )

    def read_invoice_items(path):
        return sqlite.open_databases(spark, {"music": path})[
            "music_invoice_items"
        ].collect()

    assert read_invoice_items(valid_db) == [(1, 7, 1, 1, 2)]
    with pytest.raises(PythonException, match="'2.5'"):
        read_invoice_items(invalid_db)


def test_large_sqlite_files_and_shards_are_read_in_parallel_without_loss(
    spark, tmp_path
):
    lines = [(n // 2, 1, 1, "0.99", 1) for n in range(101)]
    write_database(tmp_path / "music-1.db", invoice_items=lines[:70])
    write_database(tmp_path / "music-2.db", invoice_items=lines[70:])
    sources = sqlite.open_databases(
        spark, {"music": f"{tmp_path}/music-*.db"}, rows_per_task=25
    )

    items_df = sources["music_invoice_items"]
    assert items_df.rdd.getNumPartitions() == 5
    assert sorted(row.invoice_line_id for row in items_df.collect()) == [
        line[0] for line in lines
    ]


def test_import_overwrites_previous_import_and_is_readable_as_source(
    spark, store, tmp_path
):
    for n in (1, 2):
        path = write_database(tmp_path / f"{n}.db", invoice_items=[(n, 1, 1, "1", 1)])
        sqlite.import_databases({"music": path}, store)
    assert set(store.latest().tables) == set(MUSIC_TABLES)
    assert open_sources(spark, store.root)["music_invoice_items"].collect() == [
        (2, 1, 1, 1, 1)
    ]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("TABLE customers", "TABLE clients", "music_customers is missing"),
        ("TrackId", "SongId", "music_invoice_items has no column track_id"),
    ],
)
def test_import_aborts_on_incomplete_schema(store, tmp_path, old, new, complaint):
    path = write_database(tmp_path / "music.db", MUSIC_DDL.replace(old, new))
    with pytest.raises(SourceSchemaError, match=complaint):
        sqlite.import_databases({"music": path}, store)
    assert store.latest().version == 0


def test_missing_optional_column_is_read_as_null(spark, tmp_path):
    ddl = MUSIC_DDL.replace("TrackId", "SongId")
    path = write_database(tmp_path / "music.db", ddl, invoice_items=[(1, 2, 3, "4", 5)])
    sources = sqlite.open_databases(
        spark, {"music": path}, ["music_invoice_items.track_id"]
    )
    assert sources["music_invoice_items"].collect() == [(1, 2, None, 4, 5)]


def test_reads_shards_from_remote_filesystem(spark, tmp_path):
    write_database(tmp_path / "music 1.db", invoice_items=[(1, 1, 1, "1", 1)])
    wal_ddl = f"PRAGMA journal_mode = WAL; {MUSIC_DDL}"
    write_database(tmp_path / "music-2.db", wal_ddl, invoice_items=[(2, 1, 1, "1", 1)])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shards.link./in", tmp_path.as_uri()
    )
    sources = sqlite.open_databases(spark, {"music": "viewfs://shards/in/music*.db"})
    assert sorted(row[0] for row in sources["music_invoice_items"].collect()) == [1, 2]


def test_remote_read_bounds_memory_and_cleans_up_temp_files(
    monkeypatch, spark, tmp_path
):
    invoices = [
        (n, -n, None, "x" * 100_000, None, None, None, None) for n in range(1000)
    ]
    path = write_database(tmp_path / "music.db", invoices=invoices)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.large.link./in", tmp_path.as_uri()
    )
    sources = sqlite.open_databases(spark, {"music": "viewfs://large/in/music.db"})
    dataframe_cls = type(spark.range(0))
    peak_memory = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_memory_tracing(df, func, schema):
        def trace_memory(batches):
            tracemalloc.start()
            try:
                with patch("tempfile.tempdir", str(tmp_path)):
                    yield from func(batches)
                peak_memory.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_memory_tracing)
    actual = sources["music_invoices"].collect()
    assert sorted(row[:2] for row in actual) == [row[:2] for row in invoices]
    assert 0 < peak_memory.value < getsize(path) / 2
    assert [file.name for file in tmp_path.iterdir()] == ["music.db"]


def test_inspection_reports_all_issues_across_shards(spark, tmp_path):
    ddl = MUSIC_DDL.replace("TABLE customers", "TABLE clients")
    # The second price is deliberately not UTF-8.
    lines = [(1, "7", None, "free", 2.0), (2, "", 1, b"\xff", 2.5)]
    write_database(tmp_path / "1.db", ddl, invoice_items=lines)
    write_database(
        tmp_path / "2.db", ddl.replace("TrackId", "SongId"), invoice_items=lines[:1]
    )
    results = inspection.inspect_databases(
        spark, {"music": f"{tmp_path}/*.db"}
    ).collect()
    assert {row[1]: row[2:] for row in results if row[0] == "music_invoice_items"} == {
        "invoice_line_id": (1, 3, 0, 0, "ok"),
        "invoice_id": (2, 3, 0, 1, "unfit_values"),
        "track_id": (None, None, None, None, "missing_column"),
        "SongId": (3, 1, 1, None, "unexpected_column"),
        "unit_price": (4, 3, 0, 3, "unfit_values"),
        "quantity": (5, 3, 0, 1, "unfit_values"),
    }
    assert {(row.table_name, row.row_count, row.status) for row in results} >= {
        ("music_customers", None, "missing_table"),
        ("music_clients", 0, "unexpected_column"),
        ("music_invoices", 0, "ok"),
    }
