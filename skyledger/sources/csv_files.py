"""Read and write CSV files whose columns are defined by each file's header."""

import csv
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skyledger.errors import MissingInputError
from skyledger.files import FileSystem, escape_glob
from skyledger.functions.expressions import Sql, literal, named_columns, quoted
from skyledger.functions.numbers import parse_count
from skyledger.functions.text import matches
from skyledger.functions.times import parse_time
from skyledger.operators.columns import union_all, with_columns
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.ranking import with_global_rank
from skyledger.scratch import checkpoint, materialize
from skyledger.sources.documents import empty_table
from skyledger.sources.schemas import (
    FILE_NAME_COLUMNS,
    OMITTED_IF_ABSENT,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    TABLES,
    normalize_header,
    to_ddl,
    require_columns,
)

# RFC 4180: a quote is escaped by doubling it, and a backslash is an ordinary character.
DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

# Files with multiline values are not splittable, so each must be small enough for one task.
MAX_ROWS_PER_FILE = 1_000_000

_FILE_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}

_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_COMPLETE_RECORD_PATTERN = rf"^\uFEFF?{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Number of low bits of monotonically_increasing_id() that hold the row's offset in its partition.
_POSITION_BITS = 33

# Number of low bits of a record number that hold the record's position in its file.
_FILE_BITS = 40


@dataclass
class CsvFileGroup:
    """CSV files that share a header. Only files without multiline records are splittable."""

    header: tuple[str, ...]
    single_line: list[str] = field(default_factory=list)
    multi_line: list[str] = field(default_factory=list)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves whitespace.

    Nulls are written as empty fields and empty strings as `""`.
    """
    return df.write.format("csv").options(
        **DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        compression="none",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    )


def read_csv_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a CSV file, or all CSV files under a folder, as the named table.

    Spark matches CSV columns by position, so files are grouped by header and each group is read
    in one scan, without schema inference. Undeclared columns are ignored; empty values and
    missing optional columns become null. A folder with no files yields an empty DataFrame.
    """
    file_groups = [
        (normalize_header(file_group.header), file_group)
        for file_group in _profile_location(spark, location)
    ]
    for header, file_group in file_groups:
        sample_path = min(file_group.single_line + file_group.multi_line)
        require_columns(header, REQUIRED_COLUMNS.get(table_name, ()), sample_path)
    columns = TABLES.get(table_name) or {
        name: "string" for header, _ in file_groups for name in header
    }
    if not file_groups:
        return empty_table(spark, columns)

    order_column = ORDER_COLUMNS.get(table_name)
    group_dfs = []
    for header, file_group in file_groups:
        df = read_fields(spark, file_group)
        exprs = {
            name: _declared_column_expr(name, dtype, header)
            for name, dtype in columns.items()
        }
        if order_column and order_column not in header:
            df, exprs[order_column] = _with_record_number(df, location), "record_number"
        group_dfs.append(df.select(*named_columns(**exprs)))
    absent_columns = set(OMITTED_IF_ABSENT).difference(
        *(header for header, _ in file_groups)
    )
    return union_all(group_dfs).drop(*absent_columns)


def read_csv_extracts(
    spark: SparkSession, location: str, table_name: str
) -> list[DataFrame]:
    """Read one DataFrame per distinct header, preserving all source columns and empty strings.

    Only declared non-string columns are cast. Files without the table's order column get record
    numbers as in `read_csv_table`.
    """
    order_column = ORDER_COLUMNS.get(table_name)
    extracts = []
    for file_group in _profile_location(spark, location):
        df = read_fields(spark, file_group, **preserve_empty_string_options())
        exprs = []
        if order_column and order_column not in normalize_header(file_group.header):
            df = _with_record_number(df, location)
            exprs.append(f"record_number AS {order_column}")
        for position, name in enumerate(file_group.header):
            dtype = TABLES[table_name].get(name.strip(), "string")
            name = name if dtype == "string" else name.strip()
            exprs.append(f"{_cast_text(f'field_{position}', dtype)} AS {quoted(name)}")
        extracts.append(df.selectExpr(*exprs))
    return extracts


def preserve_empty_string_options() -> dict[str, str]:
    """Return reader options that treat only unquoted empty fields as null.

    By default Spark also reads `""` as null. A `nullValue` that occurs in no file prevents that.
    """
    return {"nullValue": uuid.uuid4().hex}


def profile_files(spark: SparkSession, locations: Sequence[str]) -> list[CsvFileGroup]:
    """Group non-empty CSV files by header and detect which contain multiline values.

    This takes a single plain-text scan on the executors, in which files of any size can be split.
    """
    if not locations:
        return []
    lines_df = spark.read.options(**_FILE_LISTING_OPTIONS).text(
        [escape_glob(path) for path in locations]
    )
    is_incomplete_record = (
        f"""contains(value, '"') AND NOT {matches("value", _COMPLETE_RECORD_PATTERN)}"""
    )
    profiles_df = (
        lines_df.selectExpr(
            "_metadata.file_path",
            "struct(_metadata.file_block_start, monotonically_increasing_id(), value) AS line",
            f"{is_incomplete_record} AS is_broken",
        )
        .filter("line.value != ''")
        .groupBy("file_path")
        # Including collect_set in the aggregation lets Spark compute the minimum without a sort.
        .agg(
            *named_columns(
                first="min(line).value", multi_line="array_max(collect_set(is_broken))"
            )
        )
        .groupBy("first", "multi_line")
        .agg(*named_columns(uris="sort_array(collect_list(file_path))"))
    )
    groups_by_header: dict[tuple[str, ...], CsvFileGroup] = {}
    for first_line, multi_line, uris in sorted(profiles_df.collect()):
        for path in map(unquote, uris):
            header = _read_header(spark, path, first_line)
            file_group = groups_by_header.setdefault(header, CsvFileGroup(header))
            (file_group.multi_line if multi_line else file_group.single_line).append(
                path
            )
    return list(groups_by_header.values())


def read_fields(
    spark: SparkSession, file_group: CsvFileGroup, **options: str
) -> DataFrame:
    """Read records into positional string columns (`field_0`, ...) with file and split metadata."""
    schema = to_ddl(
        {f"field_{position}": "string" for position in range(len(file_group.header))}
    )
    return union_all(
        spark.read.schema(schema)
        .options(**DIALECT, **options, multiLine=multi_line)
        .csv([escape_glob(path) for path in paths])
        .select(
            "*",
            "_metadata.file_path",
            "_metadata.file_name",
            "_metadata.file_block_start",
        )
        for multi_line, paths in (
            (False, file_group.single_line),
            (True, file_group.multi_line),
        )
        if paths
    )


def _profile_location(spark: SparkSession, location: str) -> list[CsvFileGroup]:
    if not FileSystem(spark, location).exists(location):
        raise MissingInputError(f"No CSV input at {location}")
    return profile_files(spark, [location])


def _read_header(spark: SparkSession, path: str, first_line: str) -> tuple[str, ...]:
    """Parse the header, opening the file only if a column name contains a line break."""
    if first_line.count('"') % 2 == 0:
        return tuple(next(csv.reader([first_line.removeprefix("\ufeff")])))
    with FileSystem(spark, path).open_lines(path) as lines:
        return tuple(
            next(
                filter(None, csv.reader(line.removeprefix("\ufeff") for line in lines))
            )
        )


def _with_record_number(df: DataFrame, location: str) -> DataFrame:
    """Add a `record_number` built from the file's rank by path and the record's position in it.

    Records are materialized before being counted per split, because a second scan could split
    the files differently. Numbers remain stable when files that sort later are added.
    """
    listing_reader = df.sparkSession.read.format("binaryFile").options(
        **_FILE_LISTING_OPTIONS
    )
    paths_df = listing_reader.load(escape_glob(location)).select("_metadata.file_path")
    split_keys = ["file_path", "file_block_start"]
    task_position = f"monotonically_increasing_id() & {2**_POSITION_BITS - 1}"
    indexed_df = materialize(with_columns(df, in_task=task_position))
    running_count = "sum(size) OVER (PARTITION BY file_path ORDER BY file_block_start)"
    offsets_df = checkpoint(
        indexed_df.groupBy(*split_keys)
        .agg(*named_columns(size="count(*)", last="max(in_task)"))
        .join(with_global_rank(paths_df, ["file_path"], "file_no"), "file_path")
        .selectExpr(
            *split_keys,
            f"shiftleft(file_no - 1, {_FILE_BITS}) + {running_count} - last AS shift",
        )
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), split_keys)
    return with_columns(joined_df, record_number="in_task + shift")


def _declared_column_expr(name: str, dtype: str, header: Sequence[str]) -> Sql:
    if name in header:
        return _cast_text(f"field_{header.index(name)}", dtype)
    if name in FILE_NAME_COLUMNS:
        return f"regexp_substr(file_name, {literal(FILE_NAME_COLUMNS[name])})"
    return f"CAST(NULL AS {dtype})"


def _cast_text(text: Sql, dtype: str) -> Sql:
    if dtype == "timestamp":
        return parse_time(text)
    if dtype == "bigint":
        return parse_count(text)
    if dtype.startswith("struct"):
        return f"from_json({text}, '{dtype}')"
    return f"try_cast({text} AS {dtype})"
