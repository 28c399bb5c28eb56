"""Web archives: exact round trips, revisits, and archives as other tools write them."""

import gzip
import hashlib
from base64 import b32encode
from datetime import datetime

import pytest

from sparklens.llm.warc import assemble_captures, read_records, write_archives

SCHEMA = "capture_id long, url string, fetched timestamp, payload string, fields map<string,string>, record string"


def digest(payload):
    return b32encode(hashlib.sha1(payload.encode()).digest()).decode()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_captures_come_back_whole(spark, tmp_path, compression):
    when = datetime(2024, 5, 1, 12)
    texts = {1: "<p>é</p>", 2: "same", 3: "same", 4: "", 5: None, 6: "ends\r\n", 7: "a\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\nWARC/1.", 8: "x" * 3_000_000}
    rows = [(i, f"http://site/{i}?q=1#part", when, text, {"page": str(i), "note": None}, "other") for i, text in texts.items()]
    rows += [rows[1], (None, None, None, "no id", None, None), (9, "odd\r\naddress", None, "same", {"page": "9\n10"}, None)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/warc", compression=compression)
    found = assemble_captures(read_records(spark, f"{tmp_path}/warc")).collect()
    assert len(found) == len(texts) + 2  # one row was an exact repeat
    assert all(len(c.requests) == 1 and len(c.metadata) == 1 for c in found)
    page = {c.metadata[0].fields.get("page"): c for c in found}
    ids = {c.answer.record_id: name for name, c in page.items()}
    for i, text in texts.items():
        answer = page[str(i)].answer
        assert (answer.payload_bytes, answer.payload_digest) == (len((text or "").encode()), digest(text or ""))
        if answer.record_type == "response":
            assert answer.payload.decode() == (text or "")
    revisits = {name: ids[c.answer.refers_to] for name, c in page.items() if c.answer.record_type == "revisit"}
    assert revisits == {"2": "9%0A10", "3": "9%0A10", "4": "5"}
    assert page["1"].answer.target_uri == "http://site/1?q=1#part"
    assert page["1"].requests[0].payload == b"" and page["9%0A10"].answer.target_uri == "odd%0D%0Aaddress"


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    rows = [(i, "http://s/", None, text, None, None) for i, text in enumerate(["ab", "ab", "abc", "abc"])]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/warc", min_revisit_bytes=3)
    kinds = [r.record_type for r in read_records(spark, f"{tmp_path}/warc").where("record_type in ('response', 'revisit')").collect()]
    assert sorted(kinds) == ["response"] * 3 + ["revisit"]


def record(kind, own, block, *headers):
    """One record as other tools write it; the contents are made up for these tests."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {own}", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    http = "Content-Type: application/http; msgtype=response"
    records = [
        record("warcinfo", "<i>", b"software: test\r\n", "Content-Type: application/warc-fields"),
        record("request", "<q>", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", "<r>", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x=1\r\nde\r\n0\r\n\r\n", "WARC-Concurrent-To: <q>", http),
        record("metadata", "<lost>", b"via: http://x/\r\n", "WARC-Concurrent-To: <none>", "Content-Type: application/warc-fields"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))  # compressed record by record
    found = {c.group_id: c for c in assemble_captures(read_records(spark, f"{tmp_path}/a.warc.gz")).collect()}
    assert set(found) == {"<q>", "<none>"}
    assert found["<q>"].answer.payload == b"abcde" and found["<q>"].answer.payload_bytes == 5
    assert found["<none>"].answer is None and found["<none>"].metadata[0].fields == {"via": "http://x/"}


def test_a_cut_archive_is_an_error_and_an_empty_one_is_not(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("resource", "<a>", b"x" * 100)[:-50])
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, f"{tmp_path}/cut.warc").collect()
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/empty")
    assert assemble_captures(read_records(spark, f"{tmp_path}/empty")).count() == 0
