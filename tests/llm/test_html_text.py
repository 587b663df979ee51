"""The main slot of pages whose elements have no telling names."""

from shelfwise.llm import html_text
from tests.llm.test_text_operators import prose


def pages(n=12):
    """Pages of plain divs: fixed texts, links and a changing side note around a story of its own on each page."""
    story = {i: f"Heading {i} {prose(i, 12 + i)} {prose(100 + i, 9)}" for i in range(n)}
    made = {}
    for i, text in story.items():
        a, b = text[: len(text) // 2].rstrip(), text[len(text) // 2 :].lstrip()
        made[i] = (f"<body><div class=x1><div>Our shop since 1950</div><div>Today: {prose(500 + i, 5)}</div></div>"
                   f"<div class=x2><div>Read on</div><div class='post-{i}'><div>{a}</div><div>{b}</div></div></div>"
                   f"<div class=x3><div>All rights reserved</div><div>Printed as number {i}</div></div>")
        story[i] = f"{a} {b}"
    return made, story


def test_template_alone_finds_the_text(spark):
    made, story = pages()
    rows = [(i, f"http://plain/{i}", page) for i, page in made.items()]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == story
    assert all(html_text.main_text(page, set()) != story[i] for i, page in made.items())


def test_slots_of_a_nested_template():
    part = html_text.Part
    body = [part(1, 0, False, 1000, 9), part(2, 1, False, 650, 3), part(3, 1, False, 350, 6), part(4, 3, False, 340, 5), part(5, 4, False, 200, 1)]
    assert html_text.main_slot(body) == 2
    # Most words of the longer element are the template's.
    assert html_text.main_slot(body + [part(9, 2, True, 600, 0)]) == 4
    assert html_text.main_slot([]) == 0
