"""What is text of a page and what is the site's.  All pages are made up for the tests."""

import time

import pytest

from tidemark.llm.pages import Page, extract_main_text

SCHEMA = "page_id long, url string, html string"


def texts(spark, bodies, host="a.test"):
    rows = [(i, f"https://{host}/{i}", None if body is None else f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return {row.page_id: row.text for row in extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


def test_elements_shared_by_some_articles_stay(spark):
    shared = "<div>The court did not reply.</div>"
    bodies = [f"<div>Top stories</div><article><div>Filed by the desk</div><p>Story {i}.</p>{shared if i < 6 else ''}</article>" for i in range(60)]
    found = texts(spark, bodies)
    # a line that all articles have is the site's, one that six have is not
    assert found == {i: f"Story {i}." + ("\nThe court did not reply." if i < 6 else "") for i in range(60)}


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ('<h2 id="related">Related work</h2><p id="social-policy">Policy</p>', "Related work\nPolicy"),
        ("<p>See the <span class='widget'>tool</span> now</p>", "See the tool now"),
        ("<div class='related'>More</div><p>End</p>", "End"),
        ("<p>Pick <select><option>one<option>two</select> or none</p>", "Pick or none"),
        ("<p>a<p>b &amp;  c<br>d</p><ul><li>e<li>f</ul>", "a\nb & c d\ne\nf"),
        ("", ""),
    ],
)
def test_text_of_one_article(inner, text):
    assert Page(f"<article>{inner}</article>").main_text(set()) == text


def test_deep_nesting_costs_nothing_extra():
    began = time.monotonic()
    assert Page("<div>word " * 20_000).main_text({1}) == "\n".join(["word"] * 20_000)
    assert time.monotonic() - began < 20


def test_empty_missing_and_repeated_pages(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
    assert texts(spark, [None, "", "<p>One</p>"]) == {0: "", 1: "", 2: "One"}
    rows = [(1, "https://a.test/1", "<div>Twice</div>")] * 9
    assert [(row.text, row.n_chars) for row in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()] == [("Twice", 5)] * 9


def test_every_page_of_a_site_equals_a_plain_reading(spark):
    frame = "<nav>Home</nav><div>Our site</div><article><header><h1>T{0}</h1><span>by A</span></header><p>{1}</p></article><div>Our site</div><footer>f</footer>"
    bodies = [frame.format(i, " ".join(f"w{i * j}" for j in range(1, 30))) for i in range(20)]
    plain = {i: f"T{i}\n" + body.split("<p>")[1].split("</p>")[0] for i, body in enumerate(bodies)}
    assert texts(spark, bodies) == plain
