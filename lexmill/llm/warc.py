"""Write WARC archives and convert whole-file gzip archives to a seekable format.

A single gzip stream is not splittable, so one task must read it from the start.
`normalize_archives` decompresses it once and rewrites each record as a separate gzip member, with
a sidecar index of offsets. The result is still a valid `.warc.gz`, and `read_records` can fetch
any record from any task.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmill import storage
from lexmill.functions.numbers import integer_divide
from lexmill.llm.batches import CHUNK_BYTES
from lexmill.llm.selections import split_by_bitmap_filter
from lexmill.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    parse_header_fields,
    iter_records,
)
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import materialize, short_lived_scratch
from lexmill.plans.sizes import get_shuffle_partitions
from lexmill.sources.file_tasks import FileTree, get_file_tree

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, uri string"

_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, "
    "http_headers map<string, string>, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BYTES_PER_READ_TASK = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write a record per page (`page_id`, `url`, `html`) to a new folder of whole-file gzip WARCs.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the minimum
    ID gets a response record and the rest get revisit records. Rows that tie for that ID or have a
    null ID are all written as responses. Null `html` becomes an empty payload, and a null `url`
    becomes `about:blank`. `date` defaults to the current time.
    """
    spark = pages.sparkSession
    storage.require_absent(spark, folder)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest")
    )
    with short_lived_scratch(spark):
        originals = materialize(
            pages.where(F.octet_length("html") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .where(F.col("original") < F.col("last"))
            .drop("last")
        )
        candidates_df, unmatched_df = split_by_bitmap_filter(pages, originals, "digest")
        joined_df = skew_join(candidates_df, originals, "digest", "left")
        joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
            _format_record(date or datetime.now(UTC))
        ).write.option("zlib.compress.level", "BEST_SPEED").text(
            folder, compression="gzip", lineSep=RECORD_END.decode()
        )


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite each `*.gz` in `source` to `target` with one gzip member per record and an index.

    Returns `archive`, `n_records`, `n_bytes` and `error`. For a corrupt file, records before the
    corruption are kept and `error` describes the failure. Each task buffers one compressed record
    at a time. An archive is renamed to its final path only once complete, followed by its index,
    so an interrupted run can be completed by rerunning it.
    """
    if storage.split_filesystem_uri(spark, source) == storage.split_filesystem_uri(
        spark, target
    ):
        raise ValueError("Archives cannot be normalized into their own folder")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz")
    file_names = reader.load(storage.escape_glob(source)).select(
        F.substring_index("path", "/", -1)
    )
    storage.make_folder(spark, target)
    rewrite = partial(
        _normalize_partition,
        get_file_tree(spark, source),
        get_file_tree(spark, target),
        level,
    )
    schema = "archive string, n_records bigint, n_bytes bigint, error string"
    return materialize(
        file_names.repartition(get_shuffle_partitions(spark)).mapInArrow(
            rewrite, schema
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes of normalized archives, with one `INDEX_SCHEMA` row per record."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    return reader.json(storage.escape_glob(folder), mode="FAILFAST")


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index entries, reading only their gzip members.

    Returns `archive`, `offset`, `headers` and `http_headers` (both keyed by lowercase name), and
    `payload` (the HTTP body, or the whole content block for non-HTTP records). Large archives are
    split across multiple tasks.
    """
    spark = index_df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return (
        index_df.select("archive", "offset", "length")
        .repartition(
            get_shuffle_partitions(spark),
            "archive",
            integer_divide(F.col("offset"), _BYTES_PER_READ_TASK),
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_fetch_records, get_file_tree(spark, folder), arrow_schema),
            _RECORD_SCHEMA,
        )
    )


def _format_record(date: datetime) -> Column:
    """Format a page as a WARC record, without the terminator. Revisit records omit the payload."""
    original_id = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    is_revisit = original_id.isNotNull()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("html"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": _target_uri(F.col("url").cast("string")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id)),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", warc_fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as `first_line`, one line per non-null field, and a trailing blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response record without a lookup."""
    hex_digest = F.md5(F.concat_ws(" ", page_id, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _normalize_partition(
    source: FileTree, target: FileTree, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch[0].to_pylist()):
        archive = (
            name if name.endswith(".warc.gz") else name.removesuffix(".gz") + ".warc.gz"
        )
        n_records, offset, error = 0, 0, None
        with (
            source.open(name) as source_file,
            target.create(archive + INDEX_SUFFIX) as index_file,
            target.create(archive) as archive_file,
        ):
            try:
                for record in iter_records(
                    gzip.GzipFile(fileobj=source_file, mode="rb")
                ):
                    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                    parts = [
                        compressor.compress(record.header),
                        *map(compressor.compress, record.block),
                    ]
                    member = b"".join(
                        [*parts, compressor.compress(RECORD_END), compressor.flush()]
                    )
                    archive_file.write(member)
                    index_file.write(
                        _format_index_line(archive, offset, len(member), record.fields)
                    )
                    n_records, offset = n_records + 1, offset + len(member)
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        stats = {"archive": [archive], "n_records": [n_records], "n_bytes": [offset]}
        yield pa.record_batch(stats | {"error": pa.array([error], pa.string())})


def _format_index_line(
    archive: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    entry = {
        "archive": archive,
        "offset": offset,
        "length": length,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "uri": fields.get("warc-target-uri"),
    }
    return json.dumps(entry).encode() + b"\n"


def _fetch_records(
    tree: FileTree, columns: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with tree.open(archive) as archive_file:
            for entry in archive_entries:
                member = archive_file.read_at(entry["length"], entry["offset"])
                content = zlib.decompress(member, _GZIP_FORMAT)
                rows.append(entry | _parse_record(content))
                buffered_bytes += len(content)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, columns)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, columns)


def _parse_record(content: bytes) -> dict:
    record = next(iter_records(io.BytesIO(content)))
    http_header, payload = b"", b"".join(record.block)
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    headers = {
        "headers": record.fields,
        "http_headers": parse_header_fields(http_header),
    }
    return headers | {"payload": payload}
