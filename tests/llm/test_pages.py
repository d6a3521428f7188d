"""The page operators against plain Python versions, on odd rows made for the tests."""

import hashlib
import re

from gridlake.llm import archive, jobs, urls

BIG = "<p>" + "ä" * 700 + "</p>"


def test_url_rules(spark):
    found = [
        None, "", "example.org/es/", "http://Example.ORG/es/1?x=/de/", "https://a.b.example.org/en/12#top", "ftp://org",
        "http://org/", "http://notexample.org/es/x", "http://shop.com/de/7", "http://shop.com/fr/7?q", "http://shop.com:80/de/",
        "a\nb://m.com/de/x", "http://com.example.net/de/", "http://...org/", "http://user@x.org/en/1", "http://x.com?/de/",
        "http://first.com/://x.org/", "http://x.com/de/", "http://x.com/de/", "HTTP://İ.com/de/é?",
    ]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(found)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == len(found)
    for row in rows:
        rest = (row.url or "").partition("://")[2]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
        path = re.split("[?#]", rest[len(host):])[0]
        fitting = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES
                   if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), row.url
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", BIG), (2, "http://b/\r\nX: y", BIG), (9, None, BIG), (3, "http://c/", "short"),
            (4, "http://d/", "short"), (5, "http://e/", None), (6, "http://f/", ""), (None, "http://g/", BIG),
            (7, "http://h/", BIG + "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    headers, payloads = archive.capture_records(pages)
    archive.write_archive(headers, payloads, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    back = archive.read_archive(spark, str(tmp_path / "a")).collect()
    assert len(back) == len(rows)
    bodies = {str(i) if i is not None else None: (b or "").encode() for i, _, b in rows}
    for row in back:
        body = bodies[row.record_id]
        revisit = row.record_id in ("1", "2", None)
        assert bytes(row.payload) == body and row.payload_bytes == len(body)
        assert row.payload_digest == hashlib.sha1(body).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", "9") if revisit else ("response", None))
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert rest[length:] == b"\r\n\r\n" and rest[:length] == (b"" if revisit else body)
        assert b"\r\nX: y" not in head
    written = {bytes(r.header) for r in headers.collect()}
    assert written == {bytes(r.header) for r in back}


def test_job_describes_rebuilt_records(spark, tmp_path):
    rows = [(1, "http://a/", BIG), (2, "http://b/", BIG), (3, None, None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Target-URI: http://b/\r\n" \
        "WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:" + hashlib.sha1(BIG.encode()).hexdigest() + \
        f"\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(BIG.encode())}\r\n\r\n"
    assert found[2].record_sha256 == hashlib.sha256((head + BIG + "\r\n\r\n").encode()).hexdigest()
    assert (found[1].record_type, found[1].refers_to, len({r.record_sha256 for r in found.values()})) == ("revisit", 2, 3)


def test_empty_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    archive.write_archive(*archive.capture_records(none), str(tmp_path / "b"))
    assert archive.read_archive(spark, str(tmp_path / "b")).count() == 0
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    assert urls.judge_urls(none, rules).count() == 0
