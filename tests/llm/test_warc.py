"""Web archives: pages written, indexed and read back."""

from collections import Counter

from repaycast.llm.warc import (archive_report, find_captures, look_up, payload_digest, read_record, read_records, url_key,
                                write_archives, write_index)


def test_url_keys():
    assert url_key("https://www.Example.com:443/a?b#c") == url_key("http://example.com/a?b") == "com,example)/a?b"
    assert url_key("http://m.example.com:8080") == "com,example,m:8080)/"
    assert isinstance(url_key(None), str) and isinstance(url_key("http://[bad"), str)


def test_round_trip_and_lookup(spark, tmp_path):
    pages = [(i, f"https://h{i % 7}.example.com/{i % 50}", f"<p>é {i}\r\n\r\n{i}</p>") for i in range(200)]
    pages += [(1000 + i, "http://copies.example.org/", "same") for i in range(40)]
    pages += [(2000, None, None), (2001, "x", ""), (2002, "http://a.example.org/\r\nWARC-Type: x", "WARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = f"file://{tmp_path}/archive"
    directory = write_index(write_archives(table, folder), folder, block_lines=16)
    records = {r.page_id: r for r in read_records(look_up(table, folder), folder).collect()}
    assert len(records) == len(pages)
    kept = {}
    for page_id, _, html in pages:
        kept[html or ""] = max(page_id, kept.get(html or "", 0))
    for page_id, _, html in pages:
        html = html or ""
        record, first = records[page_id], kept[html] == page_id
        assert (record.payload_bytes, record.payload_digest) == (len(html.encode()), payload_digest(html.encode()))
        assert (record.record_type, record.refers_to) == (("response", None) if first else ("revisit", kept[html]))
        assert record.payload == (html if first else None)

    blocks = sorted(tuple(r) for r in directory.collect())
    urls = Counter(url_key(url) for _, url, _ in pages)
    for url in ("https://h3.example.com/3", "http://copies.example.org/", "http://nobody.example.org/"):
        found = find_captures(blocks, folder, url)
        assert len(found) == urls[url_key(url)]
        assert all(read_record(folder, capture)[0] == capture[1] for capture in found)


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    write_index(write_archives(table, folder), folder)
    assert look_up(table, folder).count() == 0


def test_pages_that_share_an_id_keep_their_texts(spark, tmp_path):
    pages = [(1, "a", "one"), (1, "b", "two"), (2, "c", "two"), (1, "a", "one")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    folder = f"file://{tmp_path}/archive"
    write_index(write_archives(table, folder), folder, block_lines=1)
    found = sorted((r.page_id, r.record_type, r.payload or "", r.refers_to) for r in read_records(look_up(table, folder), folder).collect())
    assert found == [(1, "response", "one", None), (1, "response", "one", None), (1, "revisit", "", 2), (2, "response", "two", None)]
    # Only the blocks of the URLs asked for are read.
    assert {r.page_id for r in look_up(table.where("url = 'c'"), folder).collect()} == {2}


def test_report(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    last = {}
    for page_id, payload in sorted(pages.items()):
        last[payload] = page_id
    rows = archive_report(spark, sf0001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r.page_id]
        kept = last[payload] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if kept else ("revisit", last[payload]))
