"""Read and write web archives (WARC). Each archive is streamed by a single task, so it can be any size."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sponsorscope.errors import InvalidInputError
from sponsorscope.llm.batches import to_record_batch, chunk_by_weight, iter_rows
from sponsorscope.llm.columns import with_lookup, empty_if_null
from sponsorscope.llm.tasks import configure_python_workers
from sponsorscope.llm.warc_records import (
    WarcRecord,
    decode_digest,
    encode_record,
    labeled_digest,
    read_records,
)
from sponsorscope.storage import files
from sponsorscope.storage.scratch import materialize
from sponsorscope.storage.streams import create_file, open_file

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 22
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response, and the others as revisits that refer to it. Rows tied for that id are all responses, and
    null ids sort first. A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``.
    Each task writes one archive, which is overwritten if the task is retried.
    """
    spark = pages.sparkSession
    if files.list_visible_names(spark, folder):
        raise InvalidInputError(f"{folder} is not empty")
    configure_python_workers(spark)
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        empty_if_null("html").cast("binary").alias("payload"),
    )
    payload_hash = F.unhex(F.sha2("payload", 256))
    originals = materialize(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(payload_hash.alias("content"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, files.qualify_path(spark, folder), timestamp
    )
    partition_counts = with_lookup(
        rows, payload_hash, originals, "original"
    ).mapInArrow(write_partition, "records long")
    num_records = partition_counts.agg(F.sum("records")).first()[0] or 0
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return num_records


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every ``*.warc.gz`` in a folder, returning one row per record.

    Each row has the ``path``, ``offset`` and ``stored_bytes`` of its gzip member, all ``headers`` keyed by lowercase
    name, the ``http_headers``, the ``payload`` and the declared ``payload_digest`` in hexadecimal. The most
    common headers are also exposed as columns. ``error`` is null if the framing and digests are valid.
    Corrupt records are returned with ``error`` set, and an empty file produces no rows.
    """
    configure_python_workers(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    records = (
        reader.load(files.escape_glob(folder))
        .select("path")
        .mapInArrow(_read_archive_partition, from_arrow_schema(_RECORD_SCHEMA))
    )
    headers = F.col("headers")
    return records.withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
            "refers_to_record": headers["warc-refers-to"],
        }
    )


def with_originals(
    records: DataFrame, output_col: str, columns: list[str]
) -> DataFrame:
    """Add ``output_col`` with a struct of the given columns from the response that each revisit refers to.

    The value is null for other record types, or if the response is missing from ``records``. The input is
    scanned twice, so pass a materialized table.
    """
    responses = records.where("record_type = 'response' AND record_id IS NOT NULL")
    originals = materialize(
        responses.groupBy("record_id").agg(
            F.first(F.struct(*columns)).alias("original")
        )
    )
    joined = with_lookup(
        records, F.coalesce("refers_to_record", "record_id"), originals, output_col
    )
    return joined.withColumn(
        output_col, F.when(F.col("record_type") == "revisit", F.col(output_col))
    )


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _encode_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = labeled_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or original["page_id"] == page_id:
        return encode_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_headers)


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = chunk_by_weight(
        (_encode_page_record(date, *page) for page in iter_rows(batches)),
        len,
        _BUFFER_BYTES,
    )
    if first_chunk := next(chunks, None):
        num_records = 0
        with create_file(
            f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as archive:
            for members in chain([first_chunk], chunks):
                archive.write(b"".join(members))
                num_records += len(members)
        yield pa.record_batch({"records": [num_records]})


def _read_archive_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (path,) in iter_rows(batches):
        with io.BufferedReader(open_file(path), _BUFFER_BYTES) as archive:
            records = read_records(archive)
            for chunk in chunk_by_weight(
                records, lambda record: len(record.payload or b"") + 1024, _BUFFER_BYTES
            ):
                yield to_record_batch(
                    [(path, *record, _declared_digest(record)) for record in chunk],
                    _RECORD_SCHEMA,
                )


def _declared_digest(record: WarcRecord) -> str | None:
    try:
        return decode_digest(record.headers.get("warc-payload-digest", ""))[1].hex()
    except ValueError:
        return None
