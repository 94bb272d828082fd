"""Archive derivatives and site lines on pages made up for the tests."""

from __future__ import annotations

import glob
import gzip
import os
import random
import time
from collections import Counter

import pytest

from shoptally.llm import archive, site_lines
from shoptally.llm.plain_text import html_to_text

PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style><script>'<p>'</script></head><body><!-- no --><p>One  <b>t</b>wo<br>"
        "thr&eacute;e <a href='/x?a=1&amp;b=2'>link</a></p><a href=/y>y</a></body></html>")


def test_plain_text():
    assert html_to_text(PAGE) == "A & B\nOne two\nthrée link\ny"
    assert html_to_text(None) == html_to_text("") == html_to_text("<script>never closed") == ""
    assert html_to_text("1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"


@pytest.fixture(scope="module")
def records(spark):
    head = "HTTP/1.1 200 OK\r\nContent-Type: {}\r\nX-Note: a: b\r\n\r\n"
    rows = [("<urn:1>", "http://a/", "2025-01-01T00:00:00Z", (head.format("text/html; charset=latin-1") + PAGE).encode() + "é".encode("latin-1"),
             None, "sha1:GIVEN"),
            ("<urn:2>", "http://b/", None, (head.format("image/png") + "\0").encode(), "sha1:BLOCK", None),
            ("<urn:3>", None, None, b"HTTP/1.1 204 No Content", None, None), ("<urn:4>", "http://d/", None, None, None, None),
            (None, "http://e/", None, (head.format("text/html; charset=unknown-9") + "<p>x").encode(), None, None)]
    return archive.derivatives(spark.createDataFrame(rows, archive.RESPONSE)).cache()


def test_records_refer_to_their_source(records):
    got = {(r["refers_to"], r["record_type"]): r for r in records.collect()}
    assert set(got) == {("<urn:1>", "metadata"), ("<urn:1>", "conversion"), ("<urn:2>", "metadata"), ("<urn:3>", "metadata"),
                        (None, "metadata"), (None, "conversion")}
    text, facts = got["<urn:1>", "conversion"], got["<urn:1>", "metadata"]["block"].split("\r\n")
    assert text["block"].endswith("y\né") or text["block"].endswith("é")
    assert text["block_digest"] == archive.sha1(text["block"].encode()) and text["content_length"] == len(text["block"].encode())
    assert {"source-status: HTTP/1.1 200 OK", "source-header: X-Note: a: b", "source-payload-digest: sha1:GIVEN", "title: A & B",
            "outlink: /x?a=1&b=2", "outlink: /y"} <= set(facts)
    assert "source-block-digest: sha1:BLOCK" in got["<urn:2>", "metadata"]["block"]


def derive(headers, payload):
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{}\r\n".format("".join(h + "\r\n" for h in headers)).encode() + payload
    return {r[0]: r[6] for r in archive.derive_records("<urn:1>", "http://a/", block, None, None)}


def test_coded_payloads():
    page = b"<p>One</p><p>two</p>"
    packed = gzip.compress(page)
    chunks = b"%x;x=1\r\n%s\r\n3\r\n%s\r\n0\r\n\r\n" % (len(packed) - 3, packed[:-3], packed[-3:])
    for headers, payload in ((["Content-Encoding: gzip"], packed), (["Content-Encoding: gzip", "Transfer-Encoding: chunked"], chunks),
                             (["Content-Encoding: gzip"], page), (["Transfer-Encoding: chunked"], page)):
        assert derive(headers, payload)["conversion"] == "One\ntwo"


def test_a_link_cannot_add_fields():
    facts = derive([], b"<title>a\r\nb</title><a href='/x&#13;&#10;source-status: 999'>x</a>")["metadata"].split("\r\n")
    assert "title: a b" in facts and not any(f.startswith("source-status: 999") for f in facts)


@pytest.mark.parametrize("piece", ["<a ", "<a href=", "<title>", "<title", "<script ", "</p", "<!-- "])
def test_odd_pages_take_linear_time(piece):
    start = time.monotonic()
    derive([], piece.encode() * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 10


def test_written_archive_parses_record_by_record(records, scratch):
    path = os.path.join(scratch, "derived-archive")
    archive.write_archive(records, path)
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{path}/*.gz"))
    seen = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and archive.sha1(rest[:size]) == fields["WARC-Block-Digest"] and rest[size : size + 4] == b"\r\n\r\n"
        seen.append(fields["WARC-Record-ID"])
        data = rest[size + 4 :]
    assert sorted(seen) == sorted(r["record_id"] for r in records.collect())


def test_site_lines_match_counting_by_hand(spark):
    rng = random.Random(9)
    pages = [(i, f"http://h{min(int(rng.expovariate(0.5)), 9)}.example/{i}", "".join(f"<p>{rng.choice('abcdefghij')}{rng.randint(0, 9)}" for _ in range(rng.randint(0, 12))))
             for i in range(300)]
    hosts, holding = Counter(), Counter()
    lines = {i: (url.split("/")[2], html_to_text(html).split("\n") if html else []) for i, url, html in pages}
    for host, own in lines.values():
        hosts[host] += 1
        holding.update((host, line) for line in set(own))
    want = {i: "\n".join(x for x in own if holding[host, x] < 2 or holding[host, x] <= 0.1 * hosts[host]) for i, (host, own) in lines.items()}
    got = site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == want


@pytest.mark.parametrize("large_hosts", [1, 1_000])
def test_site_lines(spark, monkeypatch, large_hosts):
    monkeypatch.setattr(site_lines, "LARGE_HOSTS", large_hosts)
    pages = [(i, f"https://User@Big.example:80/{i}", f"<li>Menu<li>Own {i}<p>{'Rare' if i < 2 else 'More'} note") for i in range(40)]
    pages += [(100 + i, "http://small.example", "<p>Menu<p>Menu") for i in range(3)]
    pages += [(200, None, "<p>Menu"), (201, "no url", "<p>Menu"), (202, "http://big.example", None), (202, "http://big.example", None)]
    got = site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(pages)
    assert text[0] == "Own 0\nRare note" and text[30] == "Own 30"
    assert text[100] == "" and text[200] == text[201] == "Menu" and text[202] == ""
    assert all(r["n_lines"] - r["n_dropped"] == len([x for x in r["text"].split("\n") if x]) for r in got)
    assert site_lines.drop_site_lines(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
