"""Article extraction from made-up pages, and the wrappers behind it."""

from __future__ import annotations

from shortfall.llm import pages

HEAD = "<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>';</script></head><body>"


def test_repeats_fold_and_layouts_align():
    def parts(text):
        return [(c, False, False) for c in text]

    assert pages.show(pages.fold_repeats(parts("abbbc"))) == "a b+ c"
    assert pages.show(pages.fold_repeats(parts("xababab"))) == "x (a b)+"
    assert pages.show(pages.fold_repeats(parts("abbabbbab"))) == "(a b+)+"
    both = pages.align(pages.fold_repeats(parts("abbd")), pages.fold_repeats(parts("acbd")))
    assert pages.show(both) == "a c? b+ d"


def test_main_texts(spark):
    def plain(body):
        return f"{HEAD}<div id=top>Our site</div><div class='main-menu'>menu</div><div class=text>{body}</div><div class=comments>nice!</div></body>"

    rows = [
        ("http://a.example/1", HEAD + "<nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>Buy</div><article><h1>Big &amp; small</h1>"
         "<p><b>One</b>two<br>three\n  four<p>caf&eacute; &lt;b&gt;</p><aside>side</aside><form>x</form></article><footer>&copy;</footer>",
         "Big & small Onetwo three four café <b>"),
        ("http://b.example/1", plain("First story, 5 < 6"), "First story, 5 < 6"),
        ("http://b.example/2", plain("Second <i>st</i>ory<!-- hidden -->"), "Second story"),
        ("http://c.example/1", HEAD + "<p>alone</p><p class=cookie-notice>We use cookies", "alone"),
        (None, None, ""), ("odd", "", ""), ("odd", "<article><p>cut <b", "cut"), ("odd", "<" * 3000 + "<article>x</article>", "x"),
    ]
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h, _) in enumerate(rows)], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in pages.extract_articles(table).collect()}
    assert [found[i].text for i in range(len(rows))] == [want for _, _, want in rows]
    assert [found[i].url for i in range(len(rows))] == [u for u, _, _ in rows]
    assert pages.extract_articles(table.limit(0)).count() == 0


def texts_of(spark, rows):
    """The texts found for rows ``url, html``, in their order."""
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    return [r.text for r in pages.extract_articles(table).orderBy("page_id").collect()]


def test_pages_with_and_without_an_article_element_share_a_host(spark):
    for url in ("http://a.example/", None):
        rows = [(url, f"<div id=top>Our site</div><div class=text>story {i}</div>") for i in "xyz"]
        rows.append((url, "<div id=top>Our site</div><article><p>fourth</article>"))
        assert texts_of(spark, rows) == ["story x", "story y", "story z", "fourth"]


def test_copies_of_a_page_are_not_taken_for_its_template(spark):
    copies = [("http://a.example/", "<div id=top>Site</div><div class=text>one story</div>")] * 3
    assert texts_of(spark, copies) == ["Site one story"] * 3
    rows = [("http://b.example/", f"<div id=top>Site</div><h2>{h}</h2><p>story {i}") for i, h in enumerate("AABC")]
    rows += [("http://b.example/", f"<div id=top>Site</div><h3>Results</h3><p>story {i}") for i in (4, 5)]
    assert texts_of(spark, rows) == ["A story 0", "A story 1", "B story 2", "C story 3", "Results story 4", "Results story 5"]


def test_names_that_only_mention_boilerplate_hide_nothing():
    page = ("<body class='has-sidebar'><div class='page-with-sidebar no-search'><article class='post comments-open'><p>story</p></article>"
            "<div class='menu menu-open'>menu</div><div class=sidebar>side</div></div></body>")
    assert [text for slot, text in pages.read_slots(page) if "!" not in slot] == ["story"]


def test_layouts_that_html_allows(spark):
    """Each page stands alone on its host."""
    story = "<h2>{}</h2><p>story"
    cases = [
        ("<html><head><title>T</title><body><article><p>story", "story"),
        ("<title>T</title><meta charset=utf-8><p>story", "story"),
        ('<section id="search-algorithms">' + story.format("Search algorithms"), "Search algorithms story"),
        ('<section id="legal-notice-periods">' + story.format("Periods"), "Periods story"),
        ('<div class="post related-work">' + story.format("Work"), "Work story"),
        ("<body><form action=/x><div class=header>Site</div><p>story</p><p>more</p></form></body>", "story more"),
        ("<p>story</p><form><label>Name</label><input></form>", "story"),
        ("<p title=it's>first part</p><p>it's the second</p><p>third", "first part it's the second third"),
        ("<p title=\"a > b\" data-x='<p>'>story", "story"),
        ("<p>story</p><div id=disqus_thread><p>nice</p></div><ol class=\"commentlist\"><li>me too</ol>", "story"),
        ("<p>story</p><div class='mainMenu'>menu</div><div id='sidebar-2'>side</div><div class='td-footer-wrapper'>foot</div>", "story"),
    ]
    assert texts_of(spark, [(f"http://{i}.example/", page) for i, (page, _) in enumerate(cases)]) == [text for _, text in cases]


def test_many_open_quotes_are_read_in_one_pass():
    page = "<p title='" + "x='" * 50_000 + "<p>"
    assert sum(1 for _ in pages.read_slots(page)) <= 1
