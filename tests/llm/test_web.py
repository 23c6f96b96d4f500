"""URL verdicts over aliases, and exact round trips through web archives."""

import pytest

from transitlake.llm import urls, warc
from transitlake.session import run_folder

RULES = [("block", "bad.com", "/"), ("allow", "bad.com", "/press/"), ("allow", "good.org", "/")]


def test_rules_and_aliases(spark):
    link = '<html><LINK href="{}" rel="canonical"><p>x'
    refresh = "<meta http-equiv='refresh' content='0; url={}'>"
    pages = [(1, "https://www.BAD.com/a?x=1#t", None), (2, "http://bad.com/press/b", ""), (3, "http://notbad.com/a", "<p>canonical</p>"),
             (4, "http://mirror.net/1", link.format("http://hop.net/2")), (5, "http://hop.net/2", refresh.format("https://bad.com/a")),
             (6, "http://twin.net/1", link.format("http://good.org/z")), (7, "http://twin.net/2", link.format("http://twin.net/1")),
             (8, "http://twin.net/3", link.format("http://twin.net/2#top") + refresh.format("http://bad.com/q")),
             (9, None, None), (10, "no scheme", link.format("http://bad.com/")), (11, "x://", ""), (4, "http://mirror.net/1", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'clash' as node")
    got = [(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"])
           for r in urls.judge_urls(frame, urls.page_links(frame), RULES).collect()]
    assert sorted(got, key=lambda r: r[0]) == [
        (1, "www.bad.com", "/a", "bad.com/", "block"), (2, "bad.com", "/press/b", "bad.com/press/", "allow"),
        (3, "notbad.com", "/a", None, "allow"), (4, "mirror.net", "/1", None, "block"), (4, "mirror.net", "/1", None, "block"),
        (5, "hop.net", "/2", None, "block"), (6, "twin.net", "/1", None, "allow"), (7, "twin.net", "/2", None, "allow"),
        (8, "twin.net", "/3", None, "allow"), (9, "", "", None, "allow"), (10, "", "", None, "allow"), (11, "", "", None, "allow")]
    none = frame.where("false")
    assert urls.judge_urls(none, urls.page_links(none), RULES).collect() == []


def test_relative_targets_start_from_their_page(spark):
    link, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    page = "https://a.com/en/x/1?q=2#f"
    cases = [(page, link, "/de/x", "https://a.com/de/x"), (page, link, "//b.com/x", "https://b.com/x"),
             (page, refresh, "/de/x", "https://a.com/de/x"), (page, link, "2?r=/../", "https://a.com/en/x/2?r=/../"),
             (page, link, "../y/./3", "https://a.com/en/y/3"), (page, link, "../../../..", "https://a.com/"),
             (page, link, "?q=3", "https://a.com/en/x/1?q=3"), (page, link, "http://c.com/", "http://c.com/"),
             ("http://a.com", link, "de", "http://a.com/de"), (page, '<base href="/fr/">' + link, "z", "https://a.com/fr/z")]
    pages = spark.createDataFrame([(i, u, tag.format(t)) for i, (u, tag, t, _) in enumerate(cases)], "page_id long, url string, html string")
    got = [(r["url"], r["target"]) for r in urls.page_links(pages).collect()]
    assert sorted(got) == sorted((u, want) for u, _, _, want in cases)
    judged = urls.judge_urls(pages.where("page_id = 0"), urls.page_links(pages.where("page_id = 0")), [("block", "a.com", "/de/")])
    assert judged.first()["verdict"] == "block"


def test_archives_round_trip(spark):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    pages = [(4, "http://a/ b", "same"), (2, "http://b\n/", "same"), (9, None, None), (1, "u", long), (3, "u", long), (5, "u", ""),
             (6, "u", "once"), (6, "u", "once"), (7, "u", long + "!"), (7, "u", long + "!"), (None, "u", "no id"), (None, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as first")
    path = run_folder(spark, "test-archives")
    warc.write_archives(frame, path, segment=4096)
    got = warc.read_archives(spark, path).collect()
    first = {"same": 2, "": 5, long: 1}
    want = []
    for page, _, html in pages:
        payload = (html or "").encode()
        to = first.get(html or "")
        to = None if to == page else to
        want.append((page, "response" if to is None else "revisit", to, len(payload), warc.digest(payload), payload if to is None else None))
    key = lambda r: (r[0] is None, r[0], r[3])
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"],
                    r["payload"] and bytes(r["payload"]) if r["payload"] else r["payload"]) for r in got), key=key) == sorted(want, key=key)


def test_short_payloads_need_no_revisit(spark):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    path = run_folder(spark, "test-archives")
    warc.write_archives(frame, path, least_bytes=3)
    assert {r["record_type"] for r in warc.read_archives(spark, path).collect()} == {"response"}


def test_broken_records_are_errors():
    framed = warc.chunked(b"x" * 40000)
    assert warc.unchunked(framed) == b"x" * 40000 and warc.unchunked(warc.chunked(b"")) == b""
    with pytest.raises(ValueError):
        warc.unchunked(framed[:30000])
    with pytest.raises(ValueError):
        warc.payload_of([b"HTTP/1.1 200 OK\r\n\r\nbody"], 99)
