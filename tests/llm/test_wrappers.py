"""Main texts of pages that the tests fill from templates of their own."""

import os
import random
import re
from html import escape, unescape

from veritab.llm.wrappers import Page, main_texts, page_wrapper, read_page, reading_plan

SCHEMA = "page_id long, url string, html string, text string, host int"


def words(pick, n):
    return " ".join("".join(pick.choices("abcdeéß<&", k=pick.randint(2, 8))) for _ in range(n))


def made_up_pages():
    pick, rows, want = random.Random(6), [], []
    for i in range(240):
        title, parts = words(pick, 5), [words(pick, pick.randint(3, 60)) for _ in range(pick.randint(1, 6))]
        body = "".join(f"<p>{escape(p)}" + pick.choice(["</p>", "\n</p>\n", ""]) for p in parts)
        menu = "".join(f"<li><a href='/{k}'>{words(pick, 2)}</a></li>".replace("<&", "") for k in range(pick.randint(2, 5)))
        if i % 3 == 0:
            page = f"<html><head><title>x</title></head><body><nav><ul>{menu}</ul></nav><article><h1>{escape(title)}</h1>{body}<section class='comments'><p>{escape(words(pick, 9))}</p></section></article><aside>{escape(words(pick, 30))}</aside><footer>f</footer></body></html>"
        elif i % 3 == 1:
            page = f"<body><script>var a='<p>no</p>';</script><div id='cookieNotice'>ok?</div><div class=\"post-content\"><h1>{escape(title)}</h1>{body}</div><form><p>Name<input></form>"
        else:  # nothing but the text itself tells the parts of this template apart
            notice = "<div>All pages of this site say this.</div>" if pick.random() < 0.9 else ""
            page = f"<body>{notice}<div><h1>{escape(title)}</h1></div><table><tr><td>{body}</table></body>"
        rows.append((i, f"http://h{i % 3}.example/{i}", page, "x", 0))
        want.append(" ".join(" ".join([title, *parts]).split()))
    return rows, want


def test_texts_of_three_templates(spark):
    rows, want = made_up_pages()
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    wrong = [i for i in range(len(rows)) if got[i].text != want[i]]
    assert not wrong, (len(wrong), rows[wrong[0]][2], got[wrong[0]].text, want[wrong[0]])
    assert all(r.n_chars == len(r.text) and r.url == rows[i][1] for i, r in got.items())


def test_articles_of_given_pages(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    got = {r.page_id: r.text for r in main_texts(pages).collect()}
    for page in pages.where("html is not null").collect():
        article = re.search(r"<article>(.*)</article>", page.html, re.S)
        blocks = re.sub(r"</?(?:b|i|a|em|strong|span)\b[^>]*>", "", article[1])
        assert got[page.page_id] == " ".join(unescape(re.sub(r"<[^>]+>", " ", blocks)).split())


def texts_of(spark, pages, host="http://one.example"):
    """Main texts of made-up pages of one host."""
    df = spark.createDataFrame([(i, f"{host}/{i}", page, None, 1) for i, page in enumerate(pages)], SCHEMA)
    return [r.text for r in main_texts(df).orderBy("page_id").collect()]


def test_layout_names_and_forms_around_the_article(spark):
    pick = random.Random(2)
    texts = [[" ".join(pick.choices(["sun", "rain", "wind", "snow"], k=20)) for _ in range(3)] for _ in range(8)]
    bodies = ["".join(f"<p>{part}</p>" for part in parts) for parts in texts]
    side = "<div class='sidebar'><p>About this site</p></div>"
    replies = f"<div id='comments'><div class='comment'><p>{'I agree. ' * 90}</p></div></div>"
    around = [
        "<div class='content with-sidebar'>{}</div>" + side,
        "<div class='has-sidebar'><article>{}</article>" + side + "</div>" + replies,
        "<form action='/'><div class='page'><div class='text'>{}</div>" + side + "</div></form>",
        "<div class='has-header'><div>{}</div></div><footer>f</footer>",
    ]
    want = [" ".join(parts) for parts in texts]
    for number, template in enumerate(around):
        assert texts_of(spark, [template.format(body) for body in bodies]) == want, template
        # One such page among others of its host.
        mixed = [f"<div class='content'>{body}</div>" for body in bodies[1:]]
        if number == 0:
            assert texts_of(spark, [template.format(bodies[0]), *mixed]) == want


def test_element_of_a_single_page_is_read(spark):
    bodies = [f"<p>{word} first</p>" for word in ("one", "two", "three", "four")]
    bodies[2] += "<blockquote>said once</blockquote><table><tr><td>7<td>8</table><h3>Only here</h3>"
    pages = [f"<body><div>{body}</div><h6>All rights reserved</h6></body>" for body in bodies]
    want = ["one first", "two first", "three first said once 7 8 Only here", "four first"]
    assert texts_of(spark, pages) == want
    assert texts_of(spark, [*pages, pages[2]]) == [*want, want[2]]  # the same page delivered twice


def test_pages_are_aligned_with_the_wrapper(spark):
    lists = "<ul><li>milk<li>bread</ul>"
    pages = ["<h2>Title a</h2><div>.<p>text a</p></div>", f"<div>.<p>text b</p>{lists}</div>", f"<div>.<p>text c</p></div><h2>Title c</h2><div>.<p>more c</p>{lists}</div>"]
    got = texts_of(spark, [f"<article>{page}</article>" for page in pages])
    assert got == ["Title a . text a", ". text b milk bread", ". text c Title c . more c milk bread"]


def test_elements_unknown_to_the_wrapper():
    plan = reading_plan(page_wrapper(Page("<article><p>known</p></article><div>other</div>")))
    page = Page("<article><p>a</p><table><tr><td>b</table><div class='share'>c</div></article><div>d<p>e</p></div>")
    assert read_page(page, plan) == "a b"


def test_odd_pages(spark):
    pages = [None, "", "plain text &amp; more", "<p>a<b>b</b>c<br>d", "<!-- open", "a < b <", "<div " * 20_000, "<p class='x>y", "<script>x", "<b>" * 20_000 + "z", "<div>" * 3000 + "deep"]
    df = spark.createDataFrame([(i, None if i % 2 else f"http://o{i}.example", p, None, 1) for i, p in enumerate(pages)], SCHEMA)
    got = {r.page_id: r.text for r in main_texts(df).collect()}
    assert [got[i] for i in (0, 1, 2)] == ["", "", "plain text & more"]
    assert got[9] in ("z", "") and len(got) == len(pages)
    assert main_texts(df.limit(0)).count() == 0
