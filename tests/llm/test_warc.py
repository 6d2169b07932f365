"""Test WARC round trips and the handling of corrupt records."""

import gzip
import io
from datetime import UTC, datetime

import pytest

from filmloom.llm.warc import read_warc, write_warc
from filmloom.llm.warc_records import (
    WarcError,
    format_record,
    read_records,
    format_sha1_digest,
)
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)
RECORD = format_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": format_sha1_digest(b"hello")},
    b"hello",
)


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    pages = {
        9: "same text",
        4: "same text",
        5: None,
        6: "",
        7: warc_like_html,
        8: "ab" * 9_000_000,
    }
    urls = {4: "http://a.example/ä b\r\nWARC-Type: fake", 9: "http://b.example/?q=1"}
    df = with_conflicting_columns(
        create_df(
            spark, PAGE_SCHEMA, [(n, urls.get(n), html) for n, html in pages.items()]
        )
    )
    write_warc(df, str(tmp_path / "new folder"), CAPTURED_AT)

    actual = collect_by_id(read_warc(spark, str(tmp_path / "new folder")), "page_id")
    assert actual == collect_by_id(
        read_warc(spark, str(tmp_path / "new folder"), max_loaded_bytes=0), "page_id"
    )
    assert {n: row["refers_to"] for n, row in actual.items()} == dict.fromkeys(
        pages
    ) | {9: 4, 6: 5}
    for n, row in actual.items():
        payload = (pages[n] or "").encode()
        is_revisit = n in (6, 9)
        assert row["record_type"] == ("revisit" if is_revisit else "response")
        assert row["payload"] == (b"" if is_revisit else payload)
        assert row["payload_bytes"] == len(payload)
    empty_payload_digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert (
        actual[5]["payload_digest"]
        == actual[6]["payload_digest"]
        == empty_payload_digest
    )
    assert (
        dict(actual[9]["fields"])["warc-refers-to"]
        == dict(actual[4]["fields"])["warc-record-id"]
    )
    assert actual[4]["url"] == "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20fake"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2025-01-02T00:00:00Z") == len(pages)


def test_small_payloads_duplicate_rows_and_null_ids_are_written_as_responses(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        *[(3, "u", "abc")] * 2,
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    write_warc(
        create_df(spark, PAGE_SCHEMA, rows),
        str(tmp_path / "a"),
        CAPTURED_AT,
        min_revisit_bytes=3,
    )
    actual = to_sorted_tuples(
        read_warc(spark, str(tmp_path / "a")), "page_id", "refers_to"
    )
    assert actual == [(None, None), (1, None), (2, None), (3, None), (3, None), (4, 3)]


def test_preserves_payload_when_another_row_with_same_id_is_a_revisit(spark, tmp_path):
    rows = [(1, "u", "copied"), (2, "u", "copied"), (2, "u", "unique")]
    write_warc(create_df(spark, PAGE_SCHEMA, rows), str(tmp_path / "a"), CAPTURED_AT)
    actual = to_sorted_tuples(
        read_warc(spark, str(tmp_path / "a")), "page_id", "refers_to", "payload"
    )
    assert actual == [(1, None, b"copied"), (2, None, b"unique"), (2, 1, b"")]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(create_df(spark, PAGE_SCHEMA, []), str(tmp_path / "a"), CAPTURED_AT)
    assert read_warc(spark, str(tmp_path / "a")).count() == 0


def test_record_offsets_point_to_gzip_members():
    member = gzip.compress(RECORD)
    records = list(read_records(io.BytesIO(member * 500)))
    assert [(r.offset, r.payload) for r in records] == [
        (n * len(member), b"hello") for n in range(500)
    ]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (gzip.compress(RECORD)[:-5], "ends inside"),
        (gzip.compress(RECORD)[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(RECORD.replace(b"hello", b"jello")), "block-digest"),
        (gzip.compress(RECORD.replace(b"sha1:V", b"sha1:W", 1)), "payload"),
        (gzip.compress(RECORD.replace(b"Length: 5", b"Length: 6")), "content length"),
        (gzip.compress(RECORD * 2), "content length"),
        (gzip.compress(b"no record"), "header"),
    ],
    ids=["cut", "checksum", "block", "payload", "length", "two records", "no header"],
)
def test_corrupt_record_raises_warc_error(damaged, complaint):
    with pytest.raises(WarcError, match=complaint):
        list(read_records(io.BytesIO(gzip.compress(RECORD) + damaged)))
