"""Web archives, main texts and quality scores."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from panelprep.llm import quality, web_archive
from panelprep.llm.jobs import document_quality
from panelprep.llm.main_text import main_text, main_text_column

#: Made-up pages.
PAGE = """<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First   <b>bold</b><br>line<p>Hm.<aside>Related</aside><p>Last one here.
<div id="comments"><p>Nice read!</div></article><footer>&copy; all</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A & B\n\nFirst bold line\n\nHm.\n\nLast one here."
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""
    assert main_text("plain words") == "plain words"
    body = "".join(f"<p>{'long paragraph ' * 20}{i}</p>" for i in range(4))
    assert main_text(f"<div class='menu'>Menu</div><div>{body}</div><form>Name</form>").count("\n\n") == 3


def test_archive_gives_records_back(spark, tmp_path):
    big = "<p>é" + "x" * 200
    rows = [(3, "u3", big), (1, "u1", big), (2, None, "small"), (4, "u4", "small"), (5, "u5", None), (6, "u6", big + "!")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    web_archive.write_archive(pages, str(tmp_path / "archive"))
    records = web_archive.read_archive(spark, str(tmp_path / "archive")).select(
        "*", web_archive.header_field("WARC-Type").alias("type"), web_archive.header_field("WARC-Refers-To").alias("refers"),
        web_archive.header_field("Content-Length").cast("int").alias("length"), web_archive.whole_record().alias("record"))
    found = {r.page_id: r for r in records.collect()}
    assert {i: bytes(r.payload) for i, r in found.items()} == {i: (h or "").encode() for i, _, h in rows}
    assert {i for i, r in found.items() if r.type == "revisit"} == {3} and found[3].refers == "<urn:page:1>"
    for r in found.values():
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert len(block) == r.length + 4 and block.endswith(b"\r\n\r\n")
    # Each distinct payload is stored once, under its own digest.
    stored = spark.read.parquet(str(tmp_path / "archive" / "payloads")).collect()
    assert len(stored) == 4 and all(hashlib.sha256(p.payload).hexdigest() == p.digest for p in stored)


def test_quality_of_held_out_documents(spark, tables_dir, data_root):
    scores = document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = scores.where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.98
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0


def test_quality_scores_odd_texts(spark, odd_docs, tables_dir):
    labels = spark.createDataFrame([(3, 1), (4, 1), (6, 0), (8, None), (99, 0)], "doc_id long, quality int")
    model = quality.train_quality(odd_docs, labels)
    rows = odd_docs.select("text", quality.score_column(model, "text").alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.score == 0 or (r.text or "").strip()) for r in rows)


#: A made-up story of a heading and four paragraphs, and its text.
STORY = "<h1>The headline</h1>" + "".join(f"<p>{'A long paragraph of the story. ' * 8}{i}</p>" for i in range(4))
STORY_TEXT = "The headline\n\n" + "\n\n".join(f"{'A long paragraph of the story. ' * 8}{i}" for i in range(4))


@pytest.mark.parametrize("page", [
    f"<div>{STORY}</div><article><p>First teaser</p></article><article><p>Second teaser</p></article>",
    f"<article><p>First teaser</p></article><div>{STORY}</div>",
    f"<div class='content no-sidebar'>{STORY}</div>",
    f"<div class='post has-comments'>{STORY}</div><div class='comment-list'><p>{'Nice read! ' * 60}</p></div>",
    f"<article><svg/>{STORY}</article>",
    f"<article><svg-icon></svg-icon>{STORY}</article>",
    f"<p class='share'>Share this{STORY}",
    f"<div class='ad'>Never closed<article>{STORY}</article>",
    f"<form action='/page'><nav>Home</nav><div>{STORY}</div></form>",
    f"<html><head><meta charset=utf-8><title>T</title><body>{STORY}",
    f"<div><a href=/>Home</a> <a href=/a>About</a></div><ul><li><a>One</a><li><a>Two</a></ul><div>{STORY}</div>"
    "<div><a>Imprint</a></div>",
])
def test_story_is_found_whatever_the_markup(page):
    assert main_text(page) == STORY_TEXT


def test_headings_and_inline_parts_of_an_article():
    page = ("<article><h2 id='search-results'>Results</h2><p>One <span class='ad'>Buy!</span><svg><text>x</text></svg>line"
            "<ul><li class='share'>Share<li>Item</ul></article>")
    assert main_text(page) == "Results\n\nOne line\n\nItem"
    assert main_text("<form><label>Name</label></form>") == main_text("<div class='comments'><p>Hm</p></div>") == ""


def test_stories_without_marks(spark, data_root):
    """Without its article marks, every page still gives the same story."""
    pages = [r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect()]
    assert all(main_text(p) == main_text(p.replace("<article>", "<div>").replace("</article>", "</div>")) for p in pages if p)


def test_text_column_keeps_long_and_null_pages(spark):
    long = "<article>" + "<p>word " * 100_000 + "</article>"
    rows = spark.createDataFrame([(1, long), (2, None), (3, ""), (4, long)], "page_id long, html string")
    texts = {r.page_id: r.text for r in rows.select("page_id", main_text_column("html").alias("text")).collect()}
    assert texts[2] == texts[3] == "" and texts[1] == texts[4] == "\n\n".join(["word"] * 100_000)
