"""Archives of made-up pages, some of which hold text that looks like archive records."""

import base64
import hashlib

import pytest

from platewise.llm.warc import archive_round_trip_job, read_archives, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAYLOADS = ["plain", "", None, "plain", FAKE, f"x\n{FAKE}{FAKE}", "\nWARC/1.", "ünï\r\n\r\n\r\nWARC/1.1\r\n", "plain",
            "y\nWARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\n", f"\r\n\r\n{FAKE * 30}", "end\r\n"]


@pytest.mark.parametrize("block", ["128m", "700b"])
def test_payloads_come_back_whole(spark, tmp_path, block):
    rows = [(n, f"http://h/{n} é\n{FAKE}" if n % 3 else None, payload) for n, payload in enumerate(PAYLOADS * 3)]
    path = str(tmp_path / "archive")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path, 1)
        found = {r.record_id: r for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(rows)
    for n, _, payload in rows:
        record, first = found[f"<urn:page:{n}>"], PAYLOADS.index(payload)
        if payload and first != n:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", f"<urn:page:{first}>", None)
        else:
            assert (record.record_type, bytes(record.payload)) == ("response", (payload or "").encode())


def test_round_trip_of_odd_pages(spark, tmp_path):
    rows = [(3, "u", "same"), (2, "u", "same"), (2, "u", "same"), (None, None, None), (5, "u", ""), (6, "u", "alone")]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")
    pages.write.parquet(str(tmp_path / "some" / "pages.parquet"))
    pages.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    found = archive_round_trip_job(spark, str(tmp_path / "some")).collect()

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert sorted(map(tuple, found), key=str) == sorted([
        (3, 4, digest("same"), "revisit", 2), (2, 4, digest("same"), "response", None),
        (2, 4, digest("same"), "response", None), (None, 0, digest(""), "revisit", 5),
        (5, 0, digest(""), "response", None), (6, 5, digest("alone"), "response", None)], key=str)
    assert archive_round_trip_job(spark, str(tmp_path / "none")).count() == 0
