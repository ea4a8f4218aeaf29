import random
import time

import pytest

from eventmart.llm.html_text import LABELLED, blocks, extract, main_text
from eventmart.llm.trees import fill
from tests.llm.rows import documents, odd_texts

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy this now please</div><article><h1>A &amp; B</h1><p><b>First  part<br>second &lt;part&gt;<p>Of.</p><script>var t="</p>";</script>
<!-- <p>no</p> --><p>The <a href="/x">linked</a>\nend&nbsp;here, a < b.</p><section class="comments"><p>I liked this article a lot.</p></section></article>
<footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A & B\n\nFirst part second <part>\n\nOf.\n\nThe linked end here, a < b."


def test_elements_left_open_do_not_take_the_article():
    want = main_text(PAGE)
    assert main_text(PAGE.replace("</head>", "")) == want
    assert main_text(PAGE.replace("</head><body>", "")) == want
    for drawing in ('<svg class="a>b" width="9"/>', "<svg><path d='M0 0'/>", "<svg><text>9</text><foreignObject><p>8</p></foreignObject></svg>"):
        assert main_text(PAGE.replace("<article>", f"{drawing}<article>")) == want
        assert main_text(PAGE.replace("<h1>", f"{drawing}<h1>")) == want


def test_pages_that_end_with_the_article():
    assert main_text('<body><div class="story"><p>One two three four five.</p><p>Six seven eight nine.</p></div></body>') == (
        "One two three four five.\n\nSix seven eight nine.")
    assert main_text(PAGE.replace("<footer>&copy; us</footer>", "")) == main_text(PAGE)


def test_quotes_count_only_where_a_value_begins():
    want = main_text(PAGE)
    assert main_text(PAGE.replace('<a href="/x">', "<a title=it's href=x>")) == want
    assert main_text(PAGE.replace("<h1>", '<h1 title="5"">').replace("<p>Of", "<p title='a>b'>Of")) == want


@pytest.mark.parametrize("part", ["<b ", "<div>", "</i></x>", '<p a="', "<!", "<svg>", "<p>a"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    main_text(part * (200_000 // len(part)))
    assert time.process_time() - start < 10


def test_names_of_layouts_and_topics_do_not_make_an_aside():
    want = main_text(PAGE)
    assert main_text(PAGE.replace("<body>", '<body class="right-sidebar">')) == want
    for names in ("post category-social", "share", "tags has-comments"):
        assert main_text(PAGE.replace("<article>", f'<article class="{names}">')) == want
    assert main_text(PAGE.replace("<body>", '<body class="social">').replace("<article>", '<div class="has-sidebar">').replace("</article>", "</div>")) == want
    assert main_text(PAGE.replace("<p>I liked this article a lot.</p>", '<article class="comment"><p>I liked this article a lot.</p></article>')) == want


def test_unseen_words_in_the_labelled_layouts():
    rng, right, total = random.Random(12), 0, 0
    for template in LABELLED * 10:
        page = fill(template, rng)
        want = [block.text[1:] for block in blocks(page) if block.text.startswith("+")]
        right += main_text(page.replace("+", "")).split("\n\n") == want
        total += 1
    assert right >= 0.9 * total


def test_odd_pages(spark):
    docs = documents(spark, odd_texts() + ["<p", "<p>" * 3000, "</div></p>", "<script>never closed", PAGE, PAGE])
    rows = docs.select(extract(docs.text).alias("text")).collect()
    assert all(row.text is not None for row in rows) and rows[-1].text == rows[-2].text == main_text(PAGE)
    assert rows[0].text == rows[1].text == ""
    assert docs.limit(0).select(extract(docs.text)).count() == 0
