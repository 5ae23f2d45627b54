"""Main text of pages, and archives of pages."""

import gzip
import io
import time

from tablelearn.llm.html_text import extract_main_text, main_text
from tablelearn.llm.warc_archive import archive_pages, opened, read_records, record, sha1_base32, split_into_members

MENU = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(8)) + "</ul></nav>"
STORY = "A sentence that is long enough to count as text of the story, with &amp; and &eacute;."
PLAIN = "A sentence that is long enough to count as text of the story, with & and é."


def test_article_without_everything_around_it():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<div class="cookie-notice">Accept?</div>
      <article><h1>Head</h1><p>{STORY}<p><b>Bold</b>ly
      on.<br>Next</p><script>var a = "</p>";</script><aside>See also</aside><form>Name</form>
      <section id="comments"><p>First!</p></section></article><div class="ad">Buy</div><footer>End</footer></body>"""
    assert main_text(page) == f"Head\n\n{PLAIN}\n\nBoldly on. Next"


def test_pages_without_article_element():
    page = f"<body><div>{MENU}</div><div id='text'><p>{STORY}</p><p>Yes.</p><p>{STORY}</p></div><div><a>x</a><a>y</a></div></body>"
    assert main_text(page) == f"{PLAIN}\n\nYes.\n\n{PLAIN}"


def test_short_blocks_of_pages_without_article_element():
    page = f"""<body><div>{MENU}</div><div id="text"><h2>Part</h2><p>{STORY}</p><ul><li>One</li><li>Two</li></ul><p>{STORY}</p>
      <blockquote>Said</blockquote><table><tr><th>Year</th><td>1999</td></tr></table><div>Box</div></div><div><a>x</a><a>y</a></div></body>"""
    assert main_text(page).split("\n\n") == ["Part", PLAIN, "One", "Two", PLAIN, "Said", "Year", "1999", "Box"]


def test_page_laid_out_as_a_table():
    links = "".join(f"<a href='/{i}'>Item {i}</a><br>" for i in range(5))
    page = f"<table><tr><td>{links}</td><td><h2>Part</h2><p>{STORY}</p><p>{STORY}</p></td></tr></table>"
    assert main_text(page).split("\n\n") == ["Part", PLAIN, PLAIN]


def test_marks_do_not_exclude_the_article():
    story = f"<p>{STORY}</p><p>{STORY}</p>"
    for before, after in (('<div class="content has-sidebar"><article>', "</article><ul><li>Other</li></ul></div>"),
                          ("<form><div><article>", "</article></div></form>"), ('<form id="search"><div>', "</div></form>"),
                          ('<main><div class="with-comments">', '<div class="comments"><p>First!</p></div></div></main>')):
        assert main_text(f"<body>{MENU}{before}{story}{after}<footer>End</footer></body>") == f"{PLAIN}\n\n{PLAIN}"


def test_marked_parts_of_an_article_stay_if_they_are_text():
    page = f"""<article><div class="article-header"><h1>Head</h1></div><p>{STORY}</p><h2 id="related-work">Related work</h2>
      <p>{STORY} <a class="popup">Term</a></p><section id="discussion"><p>{STORY}</p></section><div class="share"><a>Share</a></div></article>"""
    assert main_text(page).split("\n\n") == ["Head", PLAIN, "Related work", f"{PLAIN} Term", PLAIN]


def test_elements_without_closing_tags():
    page = f"""<html><head><title>T</title><body><table><tr><td><a>x</a><a>y</a><a>z</a><td class="menu">Menu
      <tr><td><p>{STORY}<p>{STORY}</table>"""
    assert main_text(page) == f"{PLAIN}\n\n{PLAIN}"
    assert main_text(f"<head><title>T</title><p>{STORY}<ul><li class='share'>Share<li>{STORY}</ul>") == f"{PLAIN}\n\n{PLAIN}"


def test_comments_are_left_out_even_if_they_are_long():
    for n in (1, 3, 30):
        comments = "".join(f"<div class='comment'><p>{STORY} I agree.</p></div>" for _ in range(n))
        for around in ("article", "div"):
            page = f"<body><{around}><h1>Head</h1><p>{STORY}</p><p>{STORY}</p><section id='comments'>{comments}</section></{around}></body>"
            assert main_text(page) == f"Head\n\n{PLAIN}\n\n{PLAIN}"


def test_time_grows_with_the_page():
    start = time.perf_counter()
    main_text("<div>" * 40000 + STORY + "</span>" * 40000)
    assert time.perf_counter() - start < 10


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "just text"), (4, "<p"), (5, "<nav>menu</nav>"), (6, "<p>" * 3000 + "deep"), (6, "a < b")]
    found = extract_main_text(spark.createDataFrame([(i, h, "old") for i, h in pages], "page_id long, html string, text string"))
    assert found.columns == ["page_id", "text"]
    texts = {"just text", "menu", "deep", "a < b"} & {r.text for r in found.collect()}
    assert found.count() == len(pages) and texts == {"just text", "deep", "a < b"}


def test_archive_round_trip_with_revisits(spark, tmp_path):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "é\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = archive_pages(table, str(tmp_path))
    found = {r.page_id: r for r in read_records(index).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), sha1_base32(payload))
        assert found[i].record_type == ("response" if found[i].refers_to is None else "revisit")
    assert found[1].url == "http://a/%20b" and found[2].url is None
    for entry in index.collect():
        fs, path = opened(entry.archive)
        assert f"{entry.offset}\t{entry.length}\t{entry.record_id}" in fs.open_input_stream(path + ".idx").read().decode()


def test_each_record_becomes_a_member_of_its_own():
    records = [record(i, "http://x", b"p" * i, i, "D", None) for i in (0, 1, 70000)]
    out = io.BytesIO()
    index = list(split_into_members(io.BytesIO(gzip.compress(b"".join(records))), out))
    for (offset, length, *_), expected in zip(index, records, strict=True):
        assert gzip.decompress(out.getvalue()[offset:offset + length]) == expected


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(archive_pages(empty)).count() == 0
    assert extract_main_text(empty).count() == 0


def test_pages_without_an_id(spark):
    pages = [(None, "u", "same"), (5, "u", "same"), (None, "u", "other"), (None, "u", "other"), (2**60 + 1, "u", None)]
    found = read_records(archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert sorted((r.page_id or 0, bytes(r.payload or b""), r.refers_to or 0) for r in found) == [
        (0, b"other", 0), (0, b"other", 0), (0, b"same", 0), (5, b"same", 0), (2**60 + 1, b"", 0)]
