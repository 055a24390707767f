"""Exact round-trip tests for WARC archives. All pages and records are synthetic."""

import gzip
import hashlib
import json

import pytest
from pyspark.errors import PythonException

from skyledger.errors import InvalidInputError
from skyledger.llm import warc
from skyledger.llm.warc_format import parse_record
from tests.helpers import make_dataframe, rows
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type, block, *extra_headers):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *extra_headers,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip_pages(pages, folder):
    spark = pages.sparkSession
    warc.write_archives(pages, folder / "whole")
    warc.normalise_archives(spark, folder / "whole", folder / "indexed")
    return warc.read_records(warc.read_index(spark, folder / "indexed"))


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (None, "https://a.example/ї?q=%20", large_html),
        (-2, "https://a.example/", large_html),
        (-2, "https://a.example/", large_html),
        (1, None, large_html),
        (1, None, large_html),
        (2, "", small_html),
        (3, "u", small_html),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", record("response", b"inside\0").decode()),
        (7, "u", prose(0, 400_000)),
    ]
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [*pages, (8, "a b\r\nWARC-Type: x", "")]
    ).repartition(3)
    records = warc.resolve_revisits(
        round_trip_pages(with_conflicting_columns(pages_df), tmp_path / "ї 100%")
    )

    expected = []
    for page_id, url, html in [*pages, (8, "a%20b%0D%0AWARC-Type:%20x", "")]:
        payload = (html or "").encode()
        type_and_ref = ("revisit", -2) if page_id in (None, 1) else ("response", None)
        expected.append(
            (
                page_id,
                url,
                *type_and_ref,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    assert rows(records.drop("record_id")) == expected
    with pytest.raises(InvalidInputError, match="holds archives already"):
        warc.write_archives(pages_df, tmp_path / "ї 100%" / "whole")


def test_writes_each_record_as_an_indexed_gzip_member(spark, tmp_path):
    records = [
        record("warcinfo", b"by: test"),
        record("resource", bytes(3 << 20)),
        record("x", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "in" / "split.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )

    manifest = warc.normalise_archives(spark, tmp_path / "in", tmp_path / "out")

    assert rows(manifest, "records") == [(3,), (3,)]
    for name in ("whole", "split"):
        archive = (tmp_path / "out" / f"{name}.warc.gz").read_bytes()
        index = map(
            json.loads,
            (tmp_path / "out" / f"{name}.warc.gz.idx").read_text().splitlines(),
        )
        assert [
            gzip.decompress(archive[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == records
    warcinfo_index = warc.read_index(spark, tmp_path / "out").filter(
        "record_type = 'warcinfo'"
    )
    assert rows(warc.read_records(warcinfo_index), "payload") == [(b"by: test",)] * 2


def test_corrupt_input_raises_and_leaves_no_output_files(spark, tmp_path):
    # Deliberately corrupt inputs: a truncated record and an incorrect payload digest.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record("resource", b"0123456789")[:-9])
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.normalise_archives(spark, tmp_path, tmp_path / "out")
    assert not list((tmp_path / "out").iterdir())
    with pytest.raises(ValueError, match="damaged"):
        parse_record(
            record("resource", b"text", f"WARC-Payload-Digest: sha256:{'0' * 64}")
        )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        rows(round_trip_pages(make_dataframe(spark, PAGES_SCHEMA, []), tmp_path)) == []
    )
