"""Write WARC archives, make whole-file gzip archives seekable, and read records by index.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalising decompresses it once and rewrites each record as a separate gzip member, with the
member offsets in a sidecar index. This gives random access to records, so any number of tasks can
read an archive in parallel.

Tasks stream files through Arrow file systems, so folders must be accessible to all executors.
Writes are atomic and idempotent: a file is renamed to its final path only when complete, and a
retried task writes the same records to the same path.
"""

import gzip
import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.errors import InvalidInputError
from skyledger.files import FileSystem, escape_glob
from skyledger.llm.batches import values
from skyledger.llm.rows import ROW_KEY, pack_with_row_key, cleanup_shuffle_files, utf8
from skyledger.llm.warc_format import (
    CHUNK_BYTES,
    build_page_record,
    parse_record,
    split_records,
)
from skyledger.operators.skew import salted_join, with_group_aggregates
from skyledger.scratch import materialize

MIN_REVISIT_BYTES = 100

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"

# Approximate compressed bytes per task and per range read, respectively.
TASK_BYTES = 64 << 20
READ_RANGE_BYTES = 1 << 20

_GZIP_WBITS = 31
_MANIFEST_SCHEMA = "archive string, records bigint"
_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to whole-file gzip archives and return a manifest.

    The payload is the UTF-8 encoded `html`, or empty if it is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the one with the smallest `page_id` is stored, and the
    others become revisit records that refer to it. Rows tied on the smallest id are all stored.
    Whitespace and control characters in `url` are percent-encoded.

    The folder must not already contain archives, and empty input writes no files. The manifest
    lists each `archive` with its number of `records`.
    """
    spark = pages.sparkSession
    folder = _create_output_folder(spark, folder)
    df = pack_with_row_key(pages.select("page_id", "url", "html"), "page_id", "html")
    df = df.selectExpr(
        *ROW_KEY, "row.page_id", "row.url", f"{utf8('row.html')} AS payload"
    )

    dedup_candidates = df.where(f"length(payload) >= {min_revisit_bytes}")
    digests = materialize(
        dedup_candidates.selectExpr(*ROW_KEY, "unhex(sha2(payload, 256)) AS digest")
    )
    with_canonical_id = with_group_aggregates(
        digests, ["digest"], refers_to="min(row_id)"
    )
    revisits = (
        with_canonical_id.where("row_id > refers_to").groupBy(*ROW_KEY).min("refers_to")
    )
    revisits = revisits.toDF(*ROW_KEY, "refers_to")
    records = df.join(revisits.hint("merge"), ROW_KEY, "left").selectExpr(
        "page_id",
        "url",
        "refers_to",
        "length(payload) AS payload_bytes",
        "sha2(payload, 256) AS digest",
        "if(refers_to IS NULL, payload, X'') AS payload",
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_partition = partial(
        _write_archive_batches, folder=folder, captured_at=warc_date, level=level
    )
    manifest = materialize(records.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    cleanup_shuffle_files(spark)
    return manifest


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite every archive in `source` to `target` with one gzip member per record.

    File names and record bytes are preserved. Each archive gets a sidecar index with one JSON
    line per record. Multi-member archives are also accepted; a corrupt archive fails the job with
    an error naming the file. Returns each new `archive` with its number of `records`.
    """
    target = _create_output_folder(spark, target)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{ARCHIVE_SUFFIX}"
    )
    archives = reader.load(escape_glob(str(source))).selectExpr(
        "_metadata.file_path AS path"
    )
    rewrite_partition = partial(_normalise_archive_batches, folder=target, level=level)
    return materialize(archives.mapInArrow(rewrite_partition, _MANIFEST_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    path_col = "_metadata.file_path"
    archive_expr = (
        f"left({path_col}, length({path_col}) - {len(INDEX_SUFFIX)}) AS archive"
    )
    return reader.json(escape_glob(str(folder))).selectExpr(archive_expr, "*")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by `read_index` rows. Filter the index first to reduce I/O.

    Returns `page_id`, `url`, `record_id`, `record_type`, `refers_to`, `payload_bytes`,
    `payload_digest` and `payload`. Payloads are verified against their SHA-256 digests. A revisit
    has no payload, but carries the size and digest of the payload it refers to.
    """
    locations = index.select("archive", "offset", "length")
    total_bytes = locations.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        index.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = locations.repartition(
        num_partitions, "archive", F.expr(f"offset DIV {READ_RANGE_BYTES}")
    )
    sorted_locations = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        _fetch_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload` by digest, leaving it null if no stored record matches."""
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    stored = records.where(~is_revisit)
    payloads = stored.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = records.where(is_revisit).drop("payload")
    return stored.unionByName(
        salted_join(revisits, payloads, ["payload_digest"], "left")
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its URI, including the file system scheme."""
    filesystem = FileSystem(spark, str(folder))
    if filesystem.glob(str(folder), f"*{ARCHIVE_SUFFIX}"):
        raise InvalidInputError(f"{folder} holds archives already")
    filesystem.make_folder(str(folder))
    return filesystem.address(str(folder))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves non-ASCII characters unescaped, but Arrow requires them to be percent-encoded.
    return fs.FileSystem.from_uri(quote(address, safe="%/:@"))


@contextmanager
def _open_atomic_output(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it unless another attempt committed first."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    try:
        with filesystem.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
            yield stream
        if not filesystem.get_file_info(path).is_file:
            filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _write_archive_batches(
    batches: Iterable[pa.RecordBatch], folder: str, captured_at: str, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 100)
        for batch in batches
        for start in range(0, len(batch), 100)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    archive = f"{folder}/part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    record_count = 0
    with _open_atomic_output(archive) as stream:
        for page in chain([first_page], pages):
            stream.write(compressor.compress(build_page_record(page, captured_at)))
            record_count += 1
        stream.write(compressor.flush())
    yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _normalise_archive_batches(
    batches: Iterable[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for source in chain.from_iterable(values(batch["path"]) for batch in batches):
        target = f"{folder}/{source.rpartition('/')[2]}"
        try:
            record_count = _rewrite_archive(source, target, level)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{unquote(source)} is damaged: {error}") from error
        yield pa.record_batch({"archive": [target], "records": [record_count]})


def _rewrite_archive(source: str, target: str, level: int) -> int:
    """Rewrite one archive. The index is committed last so it never references a missing file."""
    filesystem, path = _resolve_filesystem(source)
    offset = record_count = 0
    with (
        filesystem.open_input_stream(path, None, CHUNK_BYTES) as compressed,
        _open_atomic_output(target + INDEX_SUFFIX) as index_stream,
        _open_atomic_output(target) as archive_stream,
    ):
        decompressed = BufferedReader(gzip.GzipFile(fileobj=compressed), CHUNK_BYTES)
        for fields, chunks in split_records(decompressed):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            length = sum(
                archive_stream.write(compressor.compress(chunk)) for chunk in chunks
            )
            length += archive_stream.write(compressor.flush())
            entry = {
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index_stream.write(f"{json.dumps(entry)}\n".encode())
            offset, record_count = offset + length, record_count + 1
    return record_count


def _fetch_record_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_input_file(path) as file:
            # Coalesce nearby records into one range read, which is faster on object stores.
            for _, range_entries in groupby(
                archive_entries, lambda entry: entry["offset"] // READ_RANGE_BYTES
            ):
                bounds = [
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in range_entries
                ]
                base_offset = bounds[0][0]
                data = memoryview(
                    file.read_at(bounds[-1][1] - base_offset, base_offset)
                )
                members = (
                    data[start - base_offset : stop - base_offset]
                    for start, stop in bounds
                )
                records = [
                    parse_record(zlib.decompress(member, _GZIP_WBITS))
                    for member in members
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
