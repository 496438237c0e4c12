"""Page text extraction, the archive converter, and the corpus pipeline as a whole."""

from __future__ import annotations

import gzip
import os
import random
import zlib
from types import SimpleNamespace

import corpus_pipeline
from rentlake.llm import web_archives
from rentlake.llm.main_text import main_lines, main_texts, page_lines
from rentlake.llm.web_archives import _split_http, convert_archives, digest, read_warc


def page(body: str) -> str:
    return f"<html><head><title>t</title></head><body><div>Our site</div>{body}<div>All rights</div><script>x()</script></body></html>"


def test_lines_that_neighbouring_pages_share_are_deleted(spark):
    rows = [(1, "http://a.example/x/1", page("<p>First &amp; <b>best</b>\n story</p><nav>Menu</nav>"), "u"),
            (2, "http://a.example/x/2", page("<p>Second story</p><p>Its end</p>"), "u"),
            (3, None, None, "u"), (4, "http://b.example/", "", None), (5, "http://c.example/", "<nav>Only a menu</nav>", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in main_texts(table).collect()}
    assert found == {1: "First & best story", 2: "Second story\nIts end", 3: "", 4: "", 5: ""}
    assert main_texts(table.limit(0)).collect() == []


def test_copies_of_a_page_are_compared_with_a_page_that_differs(spark):
    rows = [(i, f"http://a.example/x/1?utm_source={i}", page("<p>First story</p>")) for i in range(4)]
    rows += [(7, "http://a.example/x/1", ""), (8, "http://a.example/x/2", page("<p>Second story</p>"))]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "First story" for i in range(4)} | {7: "", 8: "Second story"}


def test_comparison_and_markup_check_each_other():
    def text(body: str, other: str) -> list[str]:
        return main_lines(page_lines(page(body)), page_lines(page(other)))

    teasers = "<article>Teaser</article><div>The whole long story of the page</div><div>and how it ends</div>"
    assert "The whole long story of the page" in text(teasers, "<article>Other</article><div>Another story</div>")
    framed = "<main><p>Read more with us</p><p>{}</p></main><div>{}</div>"
    assert text(framed.format("A story that only this page has", "3 views"), framed.format("Another one", "5 views")) == [
        "A story that only this page has"]
    version = "<article><p>A story that two pages have</p><p>{}</p></article>"
    assert text(version.format("Seen today"), version.format("Seen now")) == ["A story that two pages have", "Seen today"]


def test_archives_convert_with_equal_payloads_stored_once(spark, scratch):
    arc, warc = os.path.join(scratch, "arc"), os.path.join(scratch, "warc")
    os.makedirs(arc)
    payloads = [("20200102000000", b"same"), ("20200101000000", b"same"), ("20200103000000", b""), ("20200104000000", b"other\n\nlines")]
    version = b"1 0 Made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    with open(os.path.join(arc, "test.arc"), "wb") as file:
        file.write(b"filedesc://test.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(version), version))
        for date, payload in payloads:
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload
            file.write(b"http://a.example/ 0.0.0.0 %s text/html %d\n%s\n" % (date.encode(), len(block), block))
    convert_archives(spark, arc, warc)
    found = {r.date: r for r in read_warc(spark, warc).where("type in ('response', 'revisit')").collect()}
    assert len(found) == len(payloads)
    for date, payload in payloads:
        row = found[f"{date[:4]}-{date[4:6]}-{date[6:8]}T00:00:00Z"]
        revisits = date.startswith("20200102")
        assert row.type == ("revisit" if revisits else "response")
        assert row.payload_digest.endswith(digest(payload))
        assert bytes(row.payload) == (b"" if revisits else payload)
        assert (row.refers_to_date == "2020-01-01T00:00:00Z") == revisits


def test_pipeline_stages_keep_the_columns_and_only_ever_drop_documents(spark, odd_dir):
    docs = corpus_pipeline.read_table(spark, odd_dir, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, odd_dir), name)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        assert name == "tokens" or docs.columns == columns
        ids = left
    assert docs.where("not decodes_exactly or n_tokens = 0").count() == 0


def test_pipeline_stages_take_an_empty_table(spark, odd_dir):
    docs = corpus_pipeline.read_table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).collect() == []


def test_markup_that_only_looks_like_furniture_keeps_its_text():
    """Made-up pages with common class names, and elements without an end tag."""
    def text(body: str) -> list[str]:
        return [line.text for line in page_lines(body) if not line.furniture]

    assert text('<div class="content has-sidebar">Story</div><div class="site-footer">Imprint</div>') == ["Story"]
    assert text('<article class="post comments-open"><header class="entry-header"><h1>Headline</h1></header><p>Story</article>') == ["Headline", "Story"]
    assert text('<body class="main nav-open"><div id="comments-area">Nice</div>Story') == ["Story"]
    assert text("<p>One<svg/></p><p>Two</p><object-view>x</object-view><p>Three <svg><text>no</text></svg>more</p>") == ["One", "Two", "x", "Three", "more"]
    assert text('<p class="share">Share this<p>Story</p><div><span class="ad">Buy</div><p>End') == ["Story", "End"]
    assert text("<ul><li class=share>Share<li>One</ul><select><option>a<option>b</select><p>Two") == ["One", "Two"]


def test_pages_with_thousands_of_equal_lines_are_aligned_quickly():
    cells = page_lines("<table>" + "<tr><td>0</td></tr>" * 20_000 + "</table><p>{}</p>")
    assert main_lines(cells, cells[:-1]) == [cells[-1].text]


def test_only_http_messages_have_a_head():
    assert _split_http(b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody\r\n\r\nmore") == (b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n", b"body\r\n\r\nmore")
    assert _split_http(b"one paragraph\r\n\r\nanother") == (b"", b"one paragraph\r\n\r\nanother")


def test_packed_archives_are_unpacked_in_time_proportional_to_their_size(monkeypatch):
    content = random.Random(1).randbytes(3_000_000)
    packed = gzip.compress(content[:1000]) + gzip.compress(content[1000:]) + gzip.compress(b"a" * 1_000_000)
    handed_over = []

    class Counting:
        def __init__(self, bits):
            self.member = zlib.decompressobj(bits)

        def decompress(self, data, length):
            handed_over.append(len(data))
            return self.member.decompress(data, length)

        def __getattr__(self, name):
            return getattr(self.member, name)

    monkeypatch.setattr(web_archives, "zlib", SimpleNamespace(decompressobj=Counting))
    assert web_archives._unpacked(packed).read() == content + b"a" * 1_000_000
    assert sum(handed_over) < 20 * len(packed)
