import random

import numpy as np
import pytest

from ledgerlake.llm.html_text import block_vector, extract_text, main_texts, split_blocks, trained_labeller
from ledgerlake.llm.training_pages import make_page


@pytest.fixture(scope="module")
def labeller():
    return trained_labeller()


def test_blocks_hold_shown_text_with_white_space_reduced():
    html = "<head><title>t</title></head><p>One &amp; <b>t</b>wo\n\n 3<br>4<p>Next<script>var t='</p>'</script> &lt;x<div>a<a href=x>b</a>"
    assert [(text, linked) for _, text, linked in split_blocks(html)] == [("One & two 3 4", 0), ("Next <x", 0), ("ab", 0.5)]
    assert split_blocks("") == [] and split_blocks("no markup") == [([], "no markup", 0.0)]


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>t</title><body>",
        "<head><meta charset=utf-8><title>t</title>",
        "<head><noscript><link href=x><body>",
        "<head><title>t</title></head><body><noscript><img src=x>",
        "<body>\n<div><select><option>a<option>b",
        "<body><select><option>a<div></div><select><option>b</select>",
        "<body>\n <svg><path d=x>",
        "<body><noscript>off</noscript><object><param name=x>",
    ],
)
def test_text_after_a_missing_end_tag_stays(start):
    html = f"<html>{start}<p>One<p>Two<noscript>off</noscript></html>"
    assert [text for _, text, _ in split_blocks(html)] == ["One", "Two"]


def test_text_ends_an_open_head():
    assert [text for _, text, _ in split_blocks("<head><title>t</title>\nOne<p>Two")] == ["One", "Two"]


def test_held_out_blocks_are_labelled_right(labeller):
    rng = random.Random(5)
    pages = [make_page(rng) for _ in range(300)]
    scores = labeller.logits([np.array([block_vector(*block[:3]) for block in page]) for page in pages])
    right = [(own > 0) == np.array([block[3] for block in page]) for own, page in zip(scores, pages)]
    assert np.mean(np.concatenate(right)) > 0.98


def test_main_text_is_found_in_different_markup(labeller):
    """Made-up pages whose parts are named by tags or by classes."""
    text = ["A title of this page", "The first paragraph has some words, and ends.", "The second one & last."]
    body = f"<h1>{text[0]}</h1><p>{text[1]}</p>\n<p>{text[2].replace('&', '&amp;')}</p>"
    by_tags = f"<html><body><nav><ul><li>Home</li><li>News</li></ul></nav><article>{body}</article><footer>© 2020 us</footer>"
    by_class = f"""<html><body><div class="cookie-notice">We use cookies.</div><div class="menu"><a href="/">Home</a></div>
        <div class="post-content">{body}</div><div class="comments"><p>Great article, thanks!</p></div>
        <div class="sidebar"><a href="/x">Most read</a></div><div class="footer">All rights reserved.</div></body></html>"""
    assert main_texts([by_tags, by_class, ""], labeller) == [" ".join(text)] * 2 + [""]


def test_every_page_keeps_its_row(spark):
    long_page = "<article>" + "<p>Some words of a long page.</p>" * 20_000 + "</article>"
    rows = [(1, None, "x"), (1, None, "x"), (None, "", None), (2, long_page, "y"), (3, "<p" * 500 + "&am", "z")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, TEXT string"))
    assert found.columns == ["page_id", "html", "text", "n_chars"]
    result = {row["page_id"]: row for row in found.collect()}
    assert found.count() == 5 and result[1]["text"] == result[None]["text"] == ""
    assert result[2]["n_chars"] == len(result[2]["text"]) == 20_000 * 27 - 1
    assert extract_text(found.limit(0)).count() == 0
