"""Web archives and text extraction over small made-up pages."""

import base64
import gzip
import hashlib

import pytest

from tickwright.llm import page_templates, warc, web_archives
from tickwright.workspace import new_dir

PAGES = [(5, "http://a.example/1", "<p>é one</p>"), (3, "http://a.example/2", "<p>é one</p>"), (9, None, None), (4, "http://b.example", ""),
         (None, "http://b.example/x", "<p>é one</p>"), (7, "x\r\nInjected: y", "a" * 300_000)]
SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(params=[PAGES, []], ids=["pages", "empty"])
def pages(spark, request):
    return spark.createDataFrame(request.param, SCHEMA)


def _archive(spark, pages, **options):
    warc.register(spark)
    folder = new_dir(spark, "test-archives")
    web_archives.page_records(pages).write.format("warc").options(**options).mode("append").save(folder)
    return folder


def test_archive_round_trip(spark, pages):
    rows = {r.record_id: r for r in spark.read.format("warc").load(_archive(spark, pages)).collect()}
    assert len(rows) == pages.count()
    for page in pages.collect():
        row = rows[None if page.page_id is None else f"urn:page:{page.page_id}"]
        payload = (page.html or "").encode()
        first = {"<p>é one</p>": 3, "": 4}.get(page.html or "", page.page_id)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if page.page_id == first else ("revisit", f"urn:page:{first}"))
        assert row.payload == (payload if page.page_id == first else None)


def test_filters_reach_the_headers(spark):
    folder = _archive(spark, spark.createDataFrame(PAGES, SCHEMA), file_bytes=1)
    read = spark.read.format("warc").option("partition_bytes", 1000).load(folder)
    assert {r.record_id for r in read.where("record_type = 'revisit' and payload_bytes > 0").collect()} == {None, "urn:page:5"}
    assert read.where("record_id in ('urn:page:7', 'urn:page:8')").count() == 1


def test_records_without_a_stated_length_and_other_tools(spark, tmp_path):
    record = gzip.decompress(warc.record_bytes({"record_type": "response", "record_id": "urn:page:1"}, b"x" * 100_000))
    (tmp_path / "foreign.warc.gz").write_bytes(gzip.compress(record) * 3)
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [len(r.payload) for r in rows] == [100_000] * 3


def _foreign(record_id, payload, digest):
    """A made-up record as other tools write it, with headers in other cases."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (f"WARC/1.0\r\nwarc-type: response\r\nWARC-RECORD-ID:<{record_id}>\r\nWARC-Payload-Digest: {digest}\r\n"
            f"content-type: application/http\r\ncontent-length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("with_payload", [True, False], ids=["payloads", "headers"])
def test_archives_of_other_tools(spark, tmp_path, with_payload):
    payloads = {"a": b"x" * 200_000, "b": b"", "c": b"line\r\n\r\nline", "d": b"end"}
    digests = {"a": "sha256:" + hashlib.sha256(payloads["a"]).hexdigest(), "b": "sha1:" + hashlib.sha1(b"").hexdigest(),
               "c": "SHA-256:" + base64.b32encode(hashlib.sha256(payloads["c"]).digest()).decode(), "d": "crc32:unchecked"}
    records = b"".join(_foreign(i, payloads[i], digests[i]) for i in payloads)
    (tmp_path / "deep" / "er").mkdir(parents=True)
    (tmp_path / "_unfinished").mkdir()
    (tmp_path / "plain.warc").write_bytes(records)
    (tmp_path / "deep" / "er" / "one-member.warc.gz").write_bytes(gzip.compress(records))
    (tmp_path / "_unfinished" / "part.warc").write_bytes(records)
    warc.register(spark)
    reader = spark.read.format("warc")
    read = (reader if with_payload else reader.schema("record_id string, payload_digest string")).load(str(tmp_path))
    got = sorted((r.record_id, r.payload_digest, bytes(r.payload) if with_payload else None) for r in read.collect())
    assert got == sorted((i, digests[i].removeprefix("sha1:"), payloads[i] if with_payload else None) for i in payloads for _ in range(2))


def test_damaged_payload_is_reported(spark, tmp_path):
    # The digest is wrong on purpose.
    (tmp_path / "damaged.warc").write_bytes(_foreign("a", b"text", "sha256:" + "0" * 64))
    warc.register(spark)
    with pytest.raises(Exception, match="does not match its digest"):
        spark.read.format("warc").load(str(tmp_path)).collect()


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>t</title></head><body><header>Top</header><nav><ul><li><a>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p>Hel<b>lo</b>&nbsp; world<br>again
      <form>Name <input></form><script>var a = "</p>";</script><p>End<div id="comments"><div>first!</div></div></article>
      <footer>&copy; x</footer>"""
    assert page_templates.main_text(page) == "Title & more Hello world again End"


@pytest.mark.parametrize("inside, text", [
    ("<section id='related-work'>Earlier work</section>", "Earlier work"), ("<h2 id='search-results'>Results</h2>", "Results"),
    ("<div class='entry-header'><h1>Head</h1></div>", "Head"), ("<p class='notice'>Note", ""), ("<ul><li class='share'>Share<li>Item</ul>", "Item"),
    ("<svg/>Icon", "Icon"), ("<svg><path/></svg>ok", "ok"), ("<button>Push<p>more", "Push more"), ("<div class='comments'><p>First!</div>", ""),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"), ("</div></p>stray", "stray"), ("x &lt; y<!-- no --> z", "x < y z"), ("<p hidden>no</p>", "")])
def test_nothing_else_of_an_article_is_lost(inside, text):
    page = f"<body><header>Top</header><article>{inside}<p>The end.</p></article><aside><article>Teaser</article></aside><article>More</article>"
    assert page_templates.main_text(page) == f"{text} The end.".strip()


def _site(host, body, n=6):
    """Invented pages of one host; every page also comes as a copy."""
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta"]
    return [(k * 100 + i, f"http://{host}/{i}/{k}", "<html><body>" + body(i, words[i % 6]) + "</body></html>") for i in range(n) for k in (1, 2)]


def test_the_template_tells_the_article_where_no_element_does(spark):
    """Menus and boxes vary from page to page, and no name says what they are."""
    rows = _site("d.example", lambda i, w: f"<div class=x1><a>{w}</a><a>{w} two</a></div><table><tr><td class=c>{f'Text of {w}. ' * (i + 3)}"
                 f"<div class=z>Thanks for reading</div><td class=r>{w} box</table><div class=y>Imprint</div>")
    got = {r.page_id: r.text for r in page_templates.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {page_id: (f"Text of {w}. " * (i + 3)).strip() for page_id, url, _ in rows for i in [int(url.split("/")[3])]
                   for w in [["alpha", "beta", "gamma", "delta", "epsilon", "zeta"][i]]}


def test_hinted_elements_go_only_if_the_site_repeats_them(spark):
    rows = _site("e.example", lambda i, w: f"<article><p>Story {w}</p>" + ("<div class='related-work'>Cited</div>" if i == 1 else "")
                 + f"<div class='share-box'>Tell {w}</div></article>")
    got = {r.url.split("/")[3]: r.text for r in page_templates.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["0"] == "Story alpha" and got["1"] == "Story beta Cited"


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, "http://f.example/%d" % i, "<body><div class='top'>Site</div><div><p>The only story here</p></div></body>") for i in range(5)]
    got = page_templates.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.text for r in got} == {"The only story here"}


def test_text_of_pages_without_an_article_element(spark):
    rows = [(i, "http://c.example/%d" % i, f"<body><div class='top'>My site</div><div class='body'><p>Story {i}</p></div></body>")
            for i in range(4)]
    got = page_templates.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.page_id, r.text) for r in got} == {(i, f"Story {i}") for i in range(4)}


def test_extraction_of_odd_pages(pages):
    got = page_templates.extract_main_text(pages).collect()
    assert len(got) == pages.count() and all(r.n_chars == len(r.text) for r in got)
    assert {r.text for r in got} <= {"é one", "", "a" * 300_000}
