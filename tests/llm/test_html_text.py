"""Main text of made-up pages with known articles, on sites with few and with many pages."""

import random
import time

import pytest

from tickwise.llm import html_text as ht

WORDS = "the river came down a stone lamp and went on under trees with wind".split()


def made_up(rng, host, i):
    sentence = lambda n: " ".join(rng.choices(WORDS, k=n))
    paragraphs = [sentence(rng.randint(8, 60)) + f" {i} &amp; more" for _ in range(rng.randint(1, 6))]
    body = "".join(f"<p>{p[:9]}<b>{p[9:]}</b>\n" for p in paragraphs)
    comment = rng.choice(["Great read!", "Thanks for this.", "First!"])
    page = (f"<html><head><title>t {i}</title><script>var a='</p><p>';</script></head><body><div class='top-menu'><a href=/>Home</a></div>"
            f"<NAV><ul><li>News<li>Sport</ul></NAV><div id=content><h1>Title {i}</h1>{body}<form>Search <input></form>"
            f"<section class='comments'><p>{comment}</p></section></div><aside>Most read</aside><footer>&copy; {host}</footer></body></html>")
    want = [f"Title {i}"] + [p.replace("&amp;", "&") for p in paragraphs]
    return (i, f"https://{host}/{i}", page, "x"), "\n".join(want)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(8)
    hosts = ["big.example.org"] * 150 + [f"s{k}.example.net" for k in range(40) for _ in range(3)]
    return [made_up(rng, h, i) for i, h in enumerate(hosts)]


SCHEMA = "page_id long, url string, html string, Host string"


def test_articles_stay_and_surroundings_go(spark, made):
    got = {r.page_id: r.text for r in ht.main_text(spark.createDataFrame([r for r, _ in made], SCHEMA)).collect()}
    assert got == {r[0]: want for r, want in made}


def test_repeating_branch_goes_without_a_telling_name(spark, made):
    rows = [(i, u, h.replace("<aside>Most read</aside>", "<div class=x9>Weather today</div>"), x) for (i, u, h, x), _ in made if "big" in u]
    texts = [r.text for r in ht.main_text(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert not any("Weather" in t for t in texts) and all(t.startswith("Title") for t in texts)


@pytest.mark.parametrize("old, new", [
    ("<body>", "<body class='has-sidebar'>"),
    ("<body>", "<body><form action=/page.aspx>"),
    ("<body>", "<body><div class='site no-sidebar'>"),
    ("<div id=content>", "<div id=content class='comments-open'>"),
    ("<body>", "<body><form id=f><div class='no-sidebar'>")])
def test_wrappers_with_telling_names_keep_the_article(spark, made, old, new):
    # every other page has the wrapper, as on a site with two templates
    rows = [(i, u, h.replace(old, new) if i % 2 else h, x) for (i, u, h, x), _ in made]
    got = {r.page_id: r.text for r in ht.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {r[0]: want for r, want in made}


def test_copies_of_a_page_are_no_template(spark, made, monkeypatch):
    (_, url, page, x), want = made[0]
    host = [(i, url.replace("big", "copies"), page, x) for i in range(50)]
    mixed = [(1000 + i, u, h, x) for (i, u, h, x), _ in made[:60]] + [(2000 + i, url, page, x) for i in range(300)]
    wanted = {i: want for i in range(50)} | {1000 + r[0]: t for r, t in made[:60]} | {2000 + i: want for i in range(300)}
    others = [r for r, _ in made[150:]]
    for most in (ht.BROADCAST_COPIES, 0):
        monkeypatch.setattr(ht, "BROADCAST_COPIES", most)
        rows = ht.main_text(spark.createDataFrame(host + mixed + others, SCHEMA)).collect()
        assert len(rows) == len(host + mixed + others)
        got = {r.page_id: r.text for r in rows}
        assert {i: got[i] for i in wanted if i >= 1000} == {i: t for i, t in wanted.items() if i >= 1000}
        assert all(want in got[i] for i in range(50))


def test_odd_pages(spark, made):
    odd = [(1, None, None, None), (2, "no url", "", None), (3, "http://a.example.org", "<p>cut of<!-- never ends", None), (4, None, "plain &lt;b&gt;  text", None),
           (4, None, "plain &lt;b&gt;  text", None), (5, "http://b.example.org/", "<div " + "x" * 100_000, None), (6, "", "<p>long " + "word " * 50_000, None)]
    got = sorted((r.page_id, r.text) for r in ht.main_text(spark.createDataFrame(odd, SCHEMA)).collect())
    assert got[:3] == [(1, ""), (2, ""), (3, "cut of")]
    assert [t for i, t in got if i == 4] == ["plain <b> text"] * 2 and len(got[-1][1]) == 5 * 50_001 - 1
    assert ht.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("page, want", [
    ("<svg-icon></svg-icon><title-bar></title-bar><p>one</p>", "one"),
    ("<p>one <svg viewBox='0 0 1 1'/> two</p>", "one two"),
    ("<p>one <svg><title>icon</title></svg> two</p>", "one two"),
    ("<p><a title='don't'>link</a> two</p><p>World's end</p>", "link two\nWorld's end"),
    ("<p data-x = \"a > b\" hidden>one</p>", "one"),
    ("<p class=a'b>it's</p>", "it's")])
def test_markup_never_swallows_text(page, want):
    assert "\n".join(text for _, text in ht.blocks(page)) == want


def test_broken_tags_take_time_in_proportion():
    start = time.process_time()
    for bad in ("<a title='x>", '<a title="', "<a '", "<svg ", "<a ="):
        ht.blocks(bad * 100_000)
    assert time.process_time() - start < 20


def test_page_headers_go_and_article_headers_stay(spark):
    rows = [(i, f"https://h{i}.example.org/", f"<body><header>Site {i} home</header><article><header><h1>Title {i}</h1></header><p>{'words of the text ' * 9}</p></article></body>", "x")
            for i in range(30)]
    got = {r.page_id: r.text for r in ht.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Title {i}\n{('words of the text ' * 9).strip()}" for i in range(30)}
