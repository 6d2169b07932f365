"""WARC sink and source: ``.warc.gz`` files with one gzip member per record."""

from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.llm import arrays, warc_records
from filmloom.llm.warc_records import Record, WarcError
from filmloom.operators.joins import spread_join
from filmloom.storage.files import Folder
from filmloom.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_PAGE_KEY = ["page_id", "variant"]

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_file: int = 2000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id gets a
    response record and the rest get revisit records referencing it. A null ``html`` becomes an
    empty payload and a null ``url`` becomes ``about:blank``. Rows with a null id are always
    responses. Rows sharing an id are classified per payload, and duplicate rows produce identical
    records.
    """
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_text_slices(batch["payload"]):
                records = (
                    _format_page_record(warc_date, **page)
                    for page in batch[row_slice].to_pylist()
                )
                yield pa.record_batch(
                    {"line": [_gzip_without_last_byte(record) for record in records]}
                )

    pages = pages.selectExpr(
        "page_id", "url", "cast(coalesce(html, '') AS binary) AS payload"
    )
    # Hash the payload to distinguish rows that share an id.
    pages = pages.withColumn("variant", xxhash64("payload"))
    with_revisits = pages.join(
        _find_revisits(pages, min_revisit_bytes), _PAGE_KEY, "left"
    ).drop("variant")
    lines = with_revisits.mapInArrow(compress_batches, "line binary").select(
        col("line").cast("string")
    )
    # Spark's text writer passes bytes through unchanged and commits only successful task attempts.
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        location, "none", lineSep="\0"
    )
    Folder(pages.sparkSession, location).change_suffix(".txt", ".warc.gz")


def read_warc(
    spark: SparkSession, location: str, max_loaded_bytes: int = 2**25
) -> DataFrame:
    """Read a directory of ``.warc.gz`` files, one row per record. A corrupt file fails the job.

    Each row has ``file``, ``offset``, ``record_type``, ``url``, header ``fields``, ``http_fields``
    and ``payload``. ``payload_bytes`` and ``payload_digest`` (without the algorithm prefix)
    describe the full payload, even for revisit records, which omit it. ``page_id`` and
    ``refers_to`` are populated for archives written by ``write_warc``.

    Files up to ``max_loaded_bytes`` are loaded into memory from any filesystem Spark supports.
    Larger files are streamed, which requires a filesystem Arrow supports.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in _read_file_records(path, content):
                    record_type, url = map(
                        record.fields.get, ("warc-type", "warc-target-uri")
                    )
                    rows.append(
                        {
                            "file": path,
                            "record_type": record_type,
                            "url": url,
                            **record._asdict(),
                        }
                    )
                    buffered_bytes += len(record.payload)
                    if buffered_bytes >= arrays.SLICE_BYTES or len(rows) >= 2000:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    is_small_file = col("length") <= max_loaded_bytes
    sources = files.where(is_small_file).select("path", "content")
    sources = sources.unionByName(
        files.where(~is_small_file).select("path"), allowMissingColumns=True
    )
    return sources.mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    ).selectExpr(
        "*",
        """if(record_type = 'revisit', try_cast(http_fields['content-length'] AS long),
              length(payload)) AS payload_bytes""",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "try_cast(fields['page-id'] AS long) AS page_id",
        "try_cast(fields['refers-to-page-id'] AS long) AS refers_to",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map duplicate pages to the lowest id with the same payload. Only digests are shuffled."""
    eligible = pages.where(f"page_id IS NOT NULL AND length(payload) >= {min_bytes}")
    # SHA-1 is vulnerable to collision attacks, so compare payloads by SHA-256.
    digests = materialize(
        eligible.selectExpr(*_PAGE_KEY, "sha2(payload, 256) AS digest")
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicate_digests = materialize(id_ranges.where("refers_to < last"))
    joined = spread_join(digests, duplicate_digests, ["digest"], left_id=["page_id"])
    revisits = joined.where("page_id != refers_to").select(*_PAGE_KEY, "refers_to")
    return materialize(revisits.distinct())


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = warc_records.format_sha1_digest(payload)

    def format_record_id(target_page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{warc_date}/{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page_id is None else str(page_id),
    }
    http_header = _HTTP_HEADER % len(payload) + warc_records.BLANK_LINE
    if refers_to is None:
        return warc_records.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": format_record_id(refers_to),
        "Refers-To-Page-ID": str(refers_to),
    }
    return warc_records.format_record(fields | revisit_fields, http_header)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the line separator restores.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MiB or more, so an empty gzip member is appended to those first.
    """
    member = warc_records.gzip_member(record)
    return (member + warc_records.gzip_member(b"") if member[-1] else member)[:-1]


def _read_file_records(path: str, content: pa.BinaryScalar) -> Iterator[Record]:
    if content.is_valid:
        stream = pa.BufferReader(content.as_buffer())
    else:
        filesystem, fs_path = FileSystem.from_uri(
            quote(path.replace("s3a:", "s3:", 1), safe="/:@")
        )
        stream = filesystem.open_input_stream(
            fs_path, compression=None, buffer_size=2**22
        )
    with stream:
        try:
            yield from warc_records.read_records(stream)
        except WarcError as error:
            raise WarcError(f"{path}, {error}") from error
