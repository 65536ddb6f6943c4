"""Read the source systems directly from their SQLite database files.

A system may be one file or many shards. On a file system mounted on every executor, each task
opens one file read-only and streams a rowid range from it, so even a single large file is read
in parallel. On other file systems, such as HDFS or an object store, Spark loads each entire shard
in one task, so shards must fit in JVM memory and be under 2 GB. The Python worker receives a shard
in chunks and reads it from a copy on local disk, so its memory use does not grow with file size.

Name matching ignores case and underscores, and a table's system prefix is optional:
``invoices.InvoiceId`` is read as ``music_invoices.invoice_id``.
"""

import glob
import math
import sqlite3
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import closing
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from tempfile import NamedTemporaryFile
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tallystar.sources.catalog import (
    SCHEMAS,
    SYSTEMS,
    TEXT,
    WHOLE,
    Sources,
    SourceSchemaError,
    columns,
)
from tallystar.storage.files import is_mounted, mounted_path
from tallystar.storage.store import TableStore

ROWS_PER_TASK = 500_000
ROWS_PER_FETCH = 10_000

# Minimum SQLite row size, used to bound the row count by file size even if rowids are sparse.
_MIN_ROW_BYTES = 8

# Spark sends Python 10,000 rows per Arrow batch by default, so a batch of chunks is about 10 MB.
_CHUNK_BYTES = 1024

_TABLE_METADATA_SCHEMA = columns(
    path=TEXT, name=TEXT, columns=ArrayType(TEXT), first=WHOLE, last=WHOLE, bytes=WHOLE
)

# Callback that takes an open connection and one work item, and yields batches of rows.
_Reader = Callable[[sqlite3.Connection, str], Iterator[list[tuple]]]

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def import_databases(
    databases: Mapping[str, str], store: TableStore, optional: Collection[str] = ()
) -> Sources:
    """Import every table of the given systems into a store, replacing any previous import.

    A missing table or column fails the import before anything is written.
    """
    sources = open_databases(store.spark, databases, optional)
    tables = {name: sources[name] for system in databases for name in SYSTEMS[system]}
    draft = store.draft()
    draft.replace_all(tables)
    return Sources(draft.commit().read)


def open_databases(
    spark: SparkSession,
    databases: Mapping[str, str],
    optional: Collection[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> Sources:
    """Open SQLite files as sources. ``databases`` maps ``film`` and ``music`` to a path or glob.

    ``optional`` lists columns, as ``table.column``, that are read as null when missing.
    """
    metadata = {
        system: find_tables(spark, pattern) for system, pattern in databases.items()
    }

    def open_table(name: str) -> DataFrame:
        system = name.partition("_")[0]
        shards = [
            t
            for t in metadata.get(system, [])
            if get_catalog_table_name(system, t.name) == name
        ]
        if not shards:
            raise SourceSchemaError(
                f"table {name} is missing from the {system} database"
            )
        queries = [(shard, _build_select(name, shard, optional)) for shard in shards]
        schema = SCHEMAS[name]
        # Read decimals and timestamps as text and cast in Spark to avoid float precision loss.
        read_schema = columns(
            **{c.name: WHOLE if c.dataType == WHOLE else TEXT for c in schema}
        )
        raw_df = _scan_shards(spark, queries, read_schema, rows_per_task)
        return raw_df.select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )

    return Sources(open_table)


def find_tables(spark: SparkSession, pattern: str) -> list[Row]:
    """Return the ``path``, ``name`` and ``columns`` of each table in each matching file.

    Only metadata is collected to the driver.
    """
    if is_mounted(pattern):
        paths = glob.glob(mounted_path(pattern))
    else:
        paths = spark.read.format("binaryFile").load(pattern).inputFiles()
    if not paths:
        raise SourceSchemaError(f"no database file matches {pattern}")
    work = [(path, path) for path in sorted(paths)]
    return _read_in_parallel(
        spark, work, _describe_tables, _TABLE_METADATA_SCHEMA
    ).collect()


def get_catalog_table_name(system: str, stored_name: str) -> str:
    """Map a table name in a system's database to its full catalog name."""
    for name in SYSTEMS[system]:
        if loosely(name) in (loosely(stored_name), loosely(system + stored_name)):
            return name
    return f"{system}_{stored_name.removeprefix(f'{system}_')}"


def loosely(name: str) -> str:
    """Normalize a name for matching by removing underscores and lowercasing it."""
    return name.replace("_", "").lower()


def read_raw_values(
    spark: SparkSession, shards: list[Row], int_columns: Collection[str]
) -> DataFrame:
    """Read shards that share a column layout, returning each value's text as raw bytes.

    Columns are named by zero-based position. Those in ``int_columns`` get the same integer
    conversion as IDs do during an import.
    """
    column_names = shards[0].columns
    select_list = ", ".join(
        f"CAST({_build_column_expression(name, name in int_columns)} AS TEXT)"
        for name in column_names
    )
    queries = [
        (shard, f"SELECT {select_list} FROM {_quote_identifier(shard.name)}")
        for shard in shards
    ]
    schema = columns(**{str(n): BinaryType() for n in range(len(column_names))})
    return _scan_shards(spark, queries, schema, ROWS_PER_TASK)


def _build_select(name: str, shard: Row, optional: Collection[str]) -> str:
    """Build the ``SELECT`` statement that reads a table's declared columns from one shard."""
    stored_names = {loosely(column): column for column in shard.columns}
    expressions = []
    for column in SCHEMAS[name]:
        if loosely(column.name) in stored_names:
            expressions.append(
                _build_column_expression(
                    stored_names[loosely(column.name)], column.dataType == WHOLE
                )
            )
        elif f"{name}.{column.name}" in optional:
            expressions.append("NULL")
        else:
            raise SourceSchemaError(
                f"table {name} has no column {column.name} in {shard.path}"
            )
    return f"SELECT {', '.join(expressions)} FROM {_quote_identifier(shard.name)}"


def _build_partition_predicates(shard: Row, rows_per_task: int) -> list[str]:
    """Build one ``WHERE`` clause per task, together covering every rowid exactly once."""
    if shard.first is None:
        return [""]
    span = shard.last - shard.first + 1
    num_tasks = math.ceil(min(span, shard.bytes // _MIN_ROW_BYTES) / rows_per_task)
    bounds = [shard.first + span * n // num_tasks for n in range(num_tasks + 1)]
    return [
        f"WHERE rowid BETWEEN {start} AND {end - 1}" for start, end in pairwise(bounds)
    ]


def _build_column_expression(column: str, is_integer: bool) -> str:
    """Build the SQL expression that reads a column as an integer or as text.

    SQLite is dynamically typed, so non-integer values in an integer column are left as text and
    rejected downstream.
    """
    value = _quote_identifier(column)
    as_text = f"CAST({value} AS TEXT)"
    as_int = f"CAST({value} AS INTEGER)"
    return (
        f"CASE WHEN {as_int} = {value} THEN {as_int} ELSE {as_text} END"
        if is_integer
        else as_text
    )


def _scan_shards(
    spark: SparkSession,
    queries: list[tuple[Row, str]],
    schema: StructType,
    rows_per_task: int,
) -> DataFrame:
    """Read each shard with its query, partitioned by rowid range."""
    work = [
        (shard.path, f"{statement} {predicate}")
        for shard, statement in queries
        for predicate in _build_partition_predicates(shard, rows_per_task)
    ]
    return _read_in_parallel(spark, work, _fetch_batches, schema)


def _read_in_parallel(
    spark: SparkSession, work: list[tuple[str, str]], read: _Reader, schema: StructType
) -> DataFrame:
    """Apply ``read`` to each (path, work item) pair in parallel and return the resulting rows."""
    run = partial(_read_file, read, to_arrow_schema(schema))
    if is_mounted(work[0][0]):
        task_ids = spark.range(len(work), numPartitions=len(work))
        return task_ids.mapInArrow(partial(_read_mounted_databases, work, run), schema)
    work_by_file = defaultdict(list)
    for path, item in work:
        work_by_file[_file_key(path)].append(item)
    files = spark.read.format("binaryFile").load(
        sorted({unquote(path) for path, _ in work})
    )
    chunks = files.select(
        "_metadata.file_path", F.explode(_split_into_chunks(F.col("content")))
    )
    return chunks.mapInArrow(
        partial(_read_chunked_databases, work_by_file, run), schema
    )


def _split_into_chunks(content: Column) -> Column:
    """Split a binary column into an array of consecutive chunks."""

    def split_bytes(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data), F.lit(_CHUNK_BYTES))
        return F.transform(starts, lambda start: F.substring(data, start, _CHUNK_BYTES))

    # Binding the content to a lambda argument copies it once per row instead of once per chunk.
    return F.flatten(F.transform(F.array(content), split_bytes))


def _read_mounted_databases(
    work: list[tuple[str, str]], run: Callable, numbers: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, item in (
        work[task_id] for batch in numbers for task_id in batch["id"].to_pylist()
    ):
        yield from run(
            sqlite3.connect(f"{Path(path).as_uri()}?mode=ro", uri=True), [item]
        )


def _read_chunked_databases(
    work: Mapping[str, list[str]], run: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble each database in a local temporary file and read it.

    There is no upstream shuffle, so each file's chunks arrive together and in order.
    """
    rows = (row for batch in batches for row in zip(*batch.columns))
    for path, chunks in groupby(rows, lambda row: row[0].as_py()):
        with NamedTemporaryFile() as temp_file:
            temp_file.writelines(chunk.as_py() for _, chunk in chunks)
            temp_file.flush()
            # Immutable mode disables the write-ahead log, even if the file header enables it.
            database = sqlite3.connect(
                f"{Path(temp_file.name).as_uri()}?immutable=1", uri=True
            )
        # The connection keeps the unlinked file open; closing it frees the disk space.
        yield from run(database, work[_file_key(path)])


def _file_key(uri: str) -> str:
    return unquote(urlparse(uri).path)


def _read_file(
    read: _Reader, schema: pa.Schema, database: sqlite3.Connection, work: list[str]
) -> Iterator[pa.RecordBatch]:
    with closing(database):
        for item in work:
            yield from (_to_record_batch(rows, schema) for rows in read(database, item))


def _describe_tables(database: sqlite3.Connection, path: str) -> Iterator[list[tuple]]:
    (size_bytes,) = database.execute(
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    tables_sql = "SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT GLOB 'sqlite_*'"
    for (name,) in database.execute(tables_sql).fetchall():
        column_names = [
            row[1]
            for row in database.execute(f"PRAGMA table_info({_quote_identifier(name)})")
        ]
        yield [(path, name, column_names, *_row_id_range(database, name), size_bytes)]


def _fetch_batches(
    database: sqlite3.Connection, statement: str
) -> Iterator[list[tuple]]:
    database.text_factory = bytes
    cursor = database.execute(statement)
    while rows := cursor.fetchmany(ROWS_PER_FETCH):
        yield rows


def _row_id_range(
    database: sqlite3.Connection, table: str
) -> tuple[int | None, int | None]:
    """Return the min and max rowid, or ``(None, None)`` for an empty or ``WITHOUT ROWID`` table."""
    bounds_sql = ", ".join(
        f"(SELECT {agg}(rowid) FROM {_quote_identifier(table)})"
        for agg in ("min", "max")
    )
    try:
        return database.execute(f"SELECT {bounds_sql}").fetchone()
    except sqlite3.OperationalError:
        return None, None


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), schema.types)
    ]
    return pa.record_batch(arrays, schema=schema)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
