"""Write and read pages as web archives in ZIP packages with the WACZ layout.

A package holds WARC files under ``archive/``, stored without ZIP compression, and their CDXJ
indexes under ``indexes/``. Reading never extracts a member: one step loads the indexes into a table
of record locations, and another reads only those byte ranges, so even a single large package can be
read by many tasks in parallel.
"""

import gzip
import hashlib
import json
import math
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, sha2, struct, unhex

from tacklewise.llm import files
from tacklewise.llm.corpus import deduplicate_by_id
from tacklewise.llm.tasks import Columns, map_partitions
from tacklewise.llm.warc_records import (
    BLANK_LINE,
    Record,
    parse_index_line,
    payload_digest,
)
from tacklewise.llm.zip_reader import CorruptArchiveError, ZipReader
from tacklewise.operators.joins import selective_join, aggregate_by_key
from tacklewise.session import Scratch, checkpoint, qualify_path

PACKAGE_BYTES = 2**28
BYTES_PER_TASK = 2**23
WARC_NAME = "data.warc.gz"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

RECORD_LOCATION_SCHEMA = "package string, member string, offset long, length long"
RECORD_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "refers_to": "string",
    "page_id": "string",
    "url": "string",
    "date": "string",
    "payload_digest": "string",
    "payload": "binary",
}


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one record per page, with ``html`` encoded as UTF-8, to a new dataset in ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id``
    gets a response record and the others get revisit records that refer to it. Pages are never
    truncated, and null ``html`` is treated as empty. A null or empty ``url`` becomes
    ``urn:page:ID``, and whitespace in URLs is percent-encoded. Empty input produces no packages.
    Missing and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_dir = files.create_dataset_dir(spark, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    pages = deduplicate_by_id(typed_pages, "page_id", "payload")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (Record.of_page(**row, date=date) for row in rows)
        for first_record in records:
            name = f"{uuid.uuid4().hex}.wacz"
            count = _write_package(
                f"{output_dir}/{name}", chain([first_record], records), package_bytes
            )
            yield {"name": [name], "n_records": [count]}

    with Scratch(spark) as scratch:
        large_pages = pages.filter(f"length(payload) >= {min_revisit_bytes}")
        content_hash = unhex(sha2("payload", 256)).alias("content")
        page_hashes = scratch.store(large_pages.select("page_id", content_hash))
        originals = aggregate_by_key(
            page_hashes, ["content"], "min(page_id) AS original"
        )
        revisits = (
            page_hashes.join(originals, "content")
            .filter("page_id > original")
            .drop("content")
        )
        annotated_pages = selective_join(
            pages, scratch.store(revisits), ["page_id"], "left"
        )
        files.write_manifest(
            map_partitions(
                annotated_pages, write_partition, "name string, n_records long"
            ),
            output_dir,
        )


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ``package`` paths from the manifest, falling back to all ZIP files under ``input_dir``."""
    if files.has_manifest(spark, input_dir):
        path = concat(lit(f"{qualify_path(spark, input_dir)}/"), "name")
        return files.read_manifest(spark, input_dir).select(path.alias("package"))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(input_dir, pathGlobFilter="*.{wacz,zip}").selectExpr(
        "path AS package"
    )


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return the ``package``, ``member``, ``offset`` and ``length`` of every indexed record."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            with files.open_file(path) as file:
                yield from _read_indexes(ZipReader(file, path))

    return checkpoint(
        map_partitions(
            files.repartition_per_file(packages), read_partition, RECORD_LOCATION_SCHEMA
        )
    )


def read_records(
    locations: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read the records at ``locations``, which may be any subset of the ``read_indexes`` output.

    A revisit has no ``payload``, and ``refers_to`` is the ``record_id`` of its response. A corrupt
    record or a SHA-1 payload digest mismatch fails the job and reports the record's location.
    """
    total_bytes = locations.agg(F.sum("length")).first()[0] or 1
    offset_bucket = expr(f"offset DIV {math.ceil(bytes_per_task / 8)}")
    repartitioned = locations.repartition(
        math.ceil(total_bytes / bytes_per_task), "package", "member", offset_bucket
    )
    schema = ", ".join(map(" ".join, RECORD_COLUMNS.items()))
    sorted_locations = repartitioned.sortWithinPartitions("package", "member", "offset")
    records = map_partitions(sorted_locations, _read_record_batches, schema)
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Join each revisit to its response, adding the response's ``columns`` as the struct ``original``."""
    responses = records.filter("record_type != 'revisit'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    # Force a sort-merge join: Spark estimates the records' size from the package list and would
    # broadcast them regardless of their actual size.
    revisits = records.filter("refers_to IS NOT NULL")
    resolved = revisits.join(responses.hint("merge"), "refers_to", "left")
    return records.filter("refers_to IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _write_package(path: str, records: Iterable[Record], package_bytes: int) -> int:
    """Write records until the package reaches ``package_bytes``, and return the record count."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with files.create_file(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
            for record in records:
                content = record.gzipped()
                index_lines.append(record.index_line(WARC_NAME, size, len(content)))
                digest.update(content)
                size += warc.write(content)
                if size >= package_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(
            "indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, compresslevel=1
        )
        resources = [
            _build_resource_entry("archive", WARC_NAME, size, digest.hexdigest()),
            _build_resource_entry(
                "indexes", "index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor, indent=2))
    return len(index_lines)


def _build_resource_entry(directory: str, name: str, size: int, sha256: str) -> dict:
    return {
        "name": name,
        "path": f"{directory}/{name}",
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _read_indexes(package: ZipReader) -> Iterator[Columns]:
    index_names = [name for name in package.members if name.endswith(INDEX_SUFFIXES)]
    if not index_names:
        raise CorruptArchiveError(f"{package.name} holds no index.")
    for name in index_names:
        index = package.read_member(name)
        lines = (gzip.decompress(index) if name.endswith(".gz") else index).splitlines()
        locations = [
            parse_index_line(line)
            for line in lines
            if line and not line.startswith(b"!meta ")
        ]
        yield {
            "package": [package.name] * len(locations),
            "member": [f"archive/{filename}" for filename, _, _ in locations],
            "offset": [offset for _, offset, _ in locations],
            "length": [length for _, _, length in locations],
        }


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    rows, buffered_bytes = [], 0
    for path, package_locations in groupby(locations, itemgetter("package")):
        with files.open_file(path) as file:
            package = ZipReader(file, path)
            for location in package_locations:
                rows.append(
                    _read_record(
                        package, *itemgetter("member", "offset", "length")(location)
                    )
                )
                buffered_bytes += len(rows[-1]["payload"] or b"")
                if buffered_bytes > BYTES_PER_TASK:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in RECORD_COLUMNS}


def _read_record(package: ZipReader, member: str, offset: int, length: int) -> dict:
    error_prefix = f"The record at {offset} of {member} in {package.name}"
    try:
        record = Record.parse(package.read_range(member, offset, length))
    except (CorruptArchiveError, zlib.error) as error:
        raise CorruptArchiveError(f"{error_prefix} cannot be read: {error}") from error

    fields, payload = record.fields, None
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = digest.upper() if algorithm == "sha1" and len(digest) == 32 else None
    if fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
        expected_digest = digest
        digest = payload_digest(payload)
        if expected_digest not in (None, digest):
            raise CorruptArchiveError(
                f"{error_prefix} does not have its stated digest."
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": fields.get("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "payload": payload,
    }
