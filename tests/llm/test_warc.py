import gzip

import pytest

from trilha.llm import warc


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_come_back_as_nested_captures(spark, scratch, compression):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né"
    rows = [(1, "http://a.example/x?y=1", tricky, "v"), (2, "http://b.example/ two\r\nlines", "same", "v"), (5, None, "same", "v"), (3, "http://[bad", "", "v"),
            (4, "http://c.example", None, "v"), (None, "http://d.example", "same", "v"), (None, "http://d.example", "alone", "v"), (2, "http://b.example", "same", "v")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, value string")
    warc.write_archives(pages, f"{scratch}/a", "2025-01-01T00:00:00Z", compression=compression)
    records = warc.read_records(spark, f"{scratch}/a", payloads=True)
    captures = warc.assemble(records).collect()
    assert records.count() == 3 * len(rows) and len(captures) == len(rows)
    found = []
    for c in captures:
        fields = c.metadata.fields
        assert c.request.record_id
        found.append((fields.get("page-id"), c.response.type, fields.get("refers-to-page"), None if c.response.payload is None else bytes(c.response.payload).decode(),
                      c.response.payload_digest))
    expect = lambda page, kind, first, text: (page, kind, first, text if kind == "response" else None, warc.digest(text.encode()))
    assert sorted(found, key=str) == sorted([
        expect("1", "response", None, tricky), expect("2", "response", None, "same"), expect("2", "response", None, "same"), expect("5", "revisit", "2", "same"),
        expect("3", "response", None, ""), expect("4", "revisit", "3", ""), expect(None, "revisit", "2", "same"), expect(None, "response", None, "alone")], key=str)


def test_short_payloads_can_be_kept_and_tables_can_be_empty(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/b", "2025-01-01T00:00:00Z", least_bytes=3)
    assert [c.response.type for c in warc.assemble(warc.read_records(spark, f"{scratch}/b")).collect()] == ["response"] * 2
    warc.write_archives(pages.limit(0), f"{scratch}/c", "2025-01-01T00:00:00Z")
    assert warc.read_records(spark, f"{scratch}/c").count() == 0


def test_parser_reads_several_gzip_streams():
    one = warc.record("request", "<a>", "u", "d", b"block", "t").encode() + warc.END
    assert [b for _, b in warc.parse(gzip.compress(one) + gzip.compress(one))] == [b"block"] * 2
