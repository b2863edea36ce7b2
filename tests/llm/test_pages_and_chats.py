"""Page texts, conversations and the pipeline. All pages and turns here are made up for the tests."""

from __future__ import annotations

import html
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from amity.llm import chat, main_text

PAGE = ("<html><head><title>t</title><style>p{}</style></head><body><nav><p>Menu</p></nav><article><h1>Head &amp; line</h1>"
        "<p>First <b>bold</b>\n  text<br>goes on<p>Second</p><script>var x='<p>no</p>';</script><div class='user-comments'><p>Me too</p></div>"
        "<ul><li>one<li>two</ul></article><footer>Foot</footer>")


def main_part(page: str) -> list[str]:
    return [text for _, text, aside in main_text.page_blocks(page) if not aside]


def test_blocks_of_a_page():
    assert main_part(PAGE) == ["Head & line", "First bold text goes on", "Second", "one", "two"]
    assert main_text.page_blocks("") == [] and main_text.page_blocks("plain < text &lt;") == [("", "plain < text <", False)]


def test_names_around_the_article_do_not_exclude_it():
    inner = "<nav>Menu</nav><article><h1>Head</h1><p>Some text of the story</p></article><div class=sidebar>Others</div>"
    for page in (f"<body class='right-sidebar'>{inner}</body>", f"<div class='layout has-sidebar'>{inner}</div><footer>{'Foot ' * 50}</footer>",
                 f"<body><form id=page>{inner}</form></body>", f"<body class=no-ads><form><div class='has-sidebar'>{inner}</div></form></body>"):
        assert main_part(page) == ["Head", "Some text of the story"]
    assert main_part("<body class=has-banner><nav>Menu</nav><p>A page without an article</p></body>") == ["A page without an article"]
    assert main_part("<p>The story, told at length</p><aside><article>Teaser</article></aside>") == ["The story, told at length"]


def test_unnamed_furniture_of_a_small_host_is_removed(spark):
    page = "<div class=top><p>Home</p><p>Shop</p></div><article><p>Written for you by us</p><div><p>Story {0}</p></div></article><div class=end>All rights reserved</div>"
    rows = [(i, "http://small.example/x", page.format(i % 4)) for i in (0, 1, 2, 3, 4, 8, 9)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Written for you by us\nStory {i % 4}" for i, *_ in rows}


def test_headings_that_articles_share_stay(spark):
    """An article loses nothing, while an unnamed menu goes, with and without an article element."""
    for tag in ("article", "div"):
        page = f"<div><ul><li>Home<li>Shop</ul></div><{tag}><h1>Story {{0}}</h1><p>Told by {{0}}{{0}}</p><h2>Sources</h2><p>Book {{0}}</p></{tag}><div><span>Call us</span></div>"
        page = page.replace("<div><ul>", "<div class=a><ul>").replace("<div><span>", "<div class=b><span>")
        rows = [(i, "http://c.example/x", page.format(i)) for i in range(5)]
        found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
        assert {r.page_id: r.text for r in found} == {i: f"Story {i}\nTold by {i}{i}\nSources\nBook {i}" for i in range(5)}


def test_no_pages(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_given_articles_are_kept_whole(spark, data_root):
    """The text of every sample page is that of its article element, which holds only headings and paragraphs."""
    for sample in ("odd", "sf0.01"):
        pages = spark.read.parquet(f"{data_root}/{sample}/pages.parquet")
        texts = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
        for r in pages.collect():
            article = re.search(r"<article\b[^>]*>(.*?)</article>", r.html or "", re.S)
            blocks = re.split(r"</?(?:p|h\d)\b[^>]*>", article[1]) if article else []
            plain = [" ".join(html.unescape(re.sub(r"</?b>", "", text).replace("<br>", " ")).split()) for text in blocks]
            assert texts[r.page_id] == "\n".join(filter(None, plain)), r.page_id


def test_repeated_branches_of_a_host_are_removed(spark):
    page = "<body><div class=box>Call us any day</div><div class=story><p>Story {0}</p><p>Told by {0}{0}</p></div></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(20)]
    rows += [(100, "http://b.example/x", page.format(1)), (101, None, None), (102, "http://a.example/y", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3\nTold by 33" and found[100] == "Call us any day\nStory 1\nTold by 11"
    assert found[101] == found[102] == ""


def test_any_text_can_be_read_back():
    chooser = random.Random(5)
    pieces = ["<", "\\", "|", "end", "|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<|end|>", "<|text|>", "a", "\n", "é"]
    for _ in range(3000):
        turns = [(role, "".join(chooser.choices(pieces, k=chooser.randint(0, 9)))) for role in ("user", "assistant", "<|end|>")]
        formatted, loss = chat.render(turns)
        assert chat.read_back(formatted) == turns
        assert [chat.unescape(formatted[s["start"]:s["end"]]) for s in loss] == [turns[1][1]]


def test_events_fold_into_messages(spark):
    log = [(1, 1, "a", "message", "user", "Hi"), (1, 2, "b", "delta", "assistant", "Hel"), (1, 4, "b", "delta", "assistant", "!"), (1, 3, "b", "delta", "assistant", "lo"),
           (1, 5, "c", "message", "user", "Bye"), (1, 6, "b", "regenerate", "assistant", ""), (1, 7, "b", "delta", "assistant", "Good day"), (1, 8, "a", "edit", "user", "Hello"),
           (2, None, None, None, None, None), (None, 1, None, "message", "user", "x"), (None, 1, None, "message", "user", "y")]
    events = spark.createDataFrame(log, "conv_id long, seq long, message string, kind string, role string, text string")
    found = sorted((r.conv_id or 0, chat.read_back(r.formatted)) for r in chat.format_conversations(events).collect())
    assert found == [(0, [("user", "x")]), (0, [("user", "y")]), (1, [("user", "Hello"), ("assistant", "Good day")]), (2, [("", "")])]


def test_pipeline_runs_over_all_tables(spark, data_root):
    for folder in ("odd", "sf0.001"):
        source = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        result = corpus_pipeline.run(spark, f"{data_root}/{folder}")
        assert result.columns == source.columns
        assert result.count() > 0 and result.join(source, "doc_id", "left_anti").isEmpty()
        assert result.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
