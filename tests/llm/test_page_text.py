"""Page texts on made-up pages with odd markup."""

import time

import pytest

from gridrisk.llm import html_text


def test_a_repeated_box_inside_articles_is_dropped_whatever_its_length(spark):
    box = f'<div class="newsletter">{"Get our letter every week. " * 20}</div>'
    page = lambda k: f"<article><h2>Same heading</h2><p>Story {k}</p>{box}</article>"
    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(6)]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {k: f"Same heading Story {k}" for k in range(6)}


@pytest.mark.parametrize("page, text", [
    ("foo<img>bar", "foobar"), ("<big>O</big>nce", "Once"), ("<x-word>a</x-word>b", "ab"), ("<p>a<li>b", "a b"),
    ("<p title=it's>x</p> it's", "x it's"), ("<p title='a > b'>x", "x"), ("1 <b", "1 <b"), ("a<!x", "a"),
])
def test_only_blocks_part_words(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<a<", "<!", "<div>", '<a b="', "<div></b>", "<p><b>"])
def test_time_grows_with_the_page(part):
    started = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)) + "x")
    assert time.process_time() - started < 20
