"""Main text of made-up web pages."""

from fleetwatch.llm import page_text

PAGES = "page_id bigint, url string, html string, template string"


def extracted(spark, pages):
    table = spark.createDataFrame([(*p, "x") for p in pages], PAGES).repartition(3)
    return {r.page_id: r.text for r in page_text.extract_text(table).collect()}


def test_article_without_its_surroundings(spark):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style>
      <script>var t="</p><article>";</script></head><body class="has-sidebar"><header><h2>Site</h2></header>
      <nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class='ad top'>Buy</div><!-- <p>no</p> -->
      <article title="a > b"><header><h1>Gates &amp; sensors</h1></header><p><b>One<br>two
      <i>th</i>ree<p>x &lt; y</p><form><p>Join</p><button>Go</button></form>
      <div class="share-buttons"><p>Share</p></div><ul><li>first</li><li>second</ul>
      <section id="comments"><p>Nice</p></section></article>
      <aside>More</aside><footer>&copy; me</footer></body></html>"""
    text = "Gates & sensors\n\nOne two three\n\nx < y\n\nfirst\n\nsecond"
    got = extracted(spark, [
        (1, "http://a.example/1", html), (2, None, html), (3, "http://a.example/2", ""),
        (4, "http://a.example/3", None), (5, "not a url", "plain  text &amp; more"),
        (6, "http://b.example/", html.partition("<ul><li>first")[0])])
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "plain text & more",
                   6: "Gates & sensors\n\nOne two three\n\nx < y"}


def test_template_text_goes_where_no_element_names_the_article(spark):
    page = ("<html><body><div><p>Welcome to the fleet</p></div><div><h1>Report {0}</h1>"
            "<p>Gate {0} read {1} values.</p></div><div><p>All rights reserved</p></div></body></html>")
    pages = [(k, "https://User@C.example:80/x", page.format(k, k * k)) for k in range(12)]
    got = extracted(spark, [*pages, (50, "https://d.example", page.format(1, 2))])
    assert all(got[k] == f"Report {k}\n\nGate {k} read {k * k} values." for k in range(12))
    assert got[50].startswith("Welcome")  # one page tells nothing about a template


def test_template_tells_where_an_unclosed_part_ends(spark):
    page = "<html><body><div class=menu><p>Menu {0}</p>{1}<div class=post><p>Text {0}</p></div></body></html>"
    got = extracted(spark, [(k, "http://e.example/", page.format(k, "</div>" if k else ""))
                            for k in range(3)])
    assert got == {0: "Text 0", 1: "Text 1", 2: "Text 2"}


def test_long_and_empty_tables(spark):
    paragraph = "<p>" + "word " * 50 + "</p>"
    got = extracted(spark, [(1, "http://f.example", f"<article>{paragraph * 4000}</article>")])
    assert got[1].count("\n\n") == 3999
    assert extracted(spark, []) == {}


def test_side_words_inside_other_names_drop_nothing(spark):
    pages = ['<div class="container has-sidebar"><article><p>Text</p></article></div>',
             '<article class="post comments-open"><p>Text</p></article>',
             '<article id="share-prices-fall"><p>Text</p><div class="site-footer">No</div></article>']
    got = extracted(spark, [(k, f"http://{k}.example", html) for k, html in enumerate(pages)])
    assert got == dict.fromkeys(range(3), "Text")


def test_all_text_of_the_article_is_kept(spark):
    pages = ['<main><h1>Title</h1><p>Lead</p><div class="content">Body</div></main>',
             '<main><h1>Title</h1><p>Lead</p><article>Body</article><div class="share">No</div></main>',
             '<div class="sidebar-right"><main><h1>Title</h1>Lead<p>Body</main></div>',
             '<form><article class="widget"><h1>Title</h1>Lead<p>Body</article></form><nav>No</nav>',
             '<body><h1>Title</h1><p>Lead<div id="post-1">Body</div><div>No</div></body>',
             '<article>Title<p>Lead<p>Body</article><div id="comments"><article>No, a long comment'
             '</article></div>']
    got = extracted(spark, [(k, f"http://{k}.example", html) for k, html in enumerate(pages)])
    assert got == dict.fromkeys(range(6), "Title\n\nLead\n\nBody")


def test_copies_of_a_page_tell_nothing_about_a_template(spark):
    page = "<html><body><div><p>Welcome</p></div><div><p>Gate {0}</p></div></body></html>"
    pages = [(k, "http://g.example", page.format(k % 12)) for k in range(24)]
    pages += [(k, "http://h.example", page.format(1)) for k in range(30, 42)]
    got = extracted(spark, pages)
    assert all(got[k] == f"Gate {k % 12}" for k in range(24))
    assert all(got[k] == "Welcome\n\nGate 1" for k in range(30, 42))


def test_headings_of_an_article_stay_however_many_pages_have_them(spark):
    page = ("<html><body><div>Site</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>Part {0}</p>"
            "</article></body></html>")
    for n in (9, 12, 60):
        got = extracted(spark, [(k, "http://j.example", page.format(k)) for k in range(n)])
        assert got == {k: f"Dish {k}\n\nIngredients\n\nPart {k}" for k in range(n)}


def test_template_text_goes_from_every_page(spark):
    plain = "<html><body><div><p>Welcome</p></div><div><p>Gate {0}</p></div></body></html>"
    named = "<html><body><article><p>Read this first</p><p>Report {0}</p></article></body></html>"
    pages = [(k, "http://i.example", (plain if k % 2 else named).format(k)) for k in range(60)]
    pages += [(60, "http://i.example", ""), (61, "http://i.example", "<html><body><div><p>Cut")]
    got = extracted(spark, pages)
    assert all(got[k] == (f"Gate {k}" if k % 2 else f"Read this first\n\nReport {k}") for k in range(60))
    assert (got[60], got[61]) == ("", "Cut")


def test_text_of_an_optional_part_is_told_by_its_place_in_the_template(spark):
    page = ("<html><body><div>Welcome</div>{1}<div>Latest</div><div>Report {0}</div>{2}"
            "<div>All rights reserved</div></body></html>")
    pages = [(k, "http://k.example", page.format(k, "<div>Members save</div>" if k % 2 else "",
                                                 "" if k % 3 else "<div>Summary</div>")) for k in range(60)]
    got = extracted(spark, pages)
    assert got == {k: f"Report {k}" + ("" if k % 3 else "\n\nSummary") for k in range(60)}


def test_places_are_told_apart_until_nothing_changes(spark):
    """The first step finds that every page has one section ahead of "More", the next that the
    optional note stands before it."""
    page = ("<html><body><div>Welcome</div>{1}<section>Day {0}</section><div>Gate {0}</div><div>More</div>"
            "{2}<div>All rights reserved</div></body></html>")
    pages = [(k, "http://l.example", page.format(k, "<div>Members save</div>" if k % 2 else "",
                                                 f"<section>Item {k}</section>" * (k % 3))) for k in range(60)]
    got = extracted(spark, pages)
    assert got == {k: "\n\n".join([f"Day {k}", f"Gate {k}"] + [f"Item {k}"] * (k % 3)) for k in range(60)}


def test_classes_without_one_order_or_across_larger_ones_are_dropped():
    classes = [[1, 2, 3, 4], [5, 6, 7]]
    assert page_text.orders([1, 2, 5, 6, 7, 5, 6, 7, 3, 4], classes) == {0: [1, 2, 3, 4], 1: [5, 6, 7]}
    assert page_text.orders([1, 2, 5, 6, 7, 6, 5, 7, 3, 4], classes) == {0: [1, 2, 3, 4], 1: []}
    assert page_text.orders([1, 2, 5, 6, 3, 7, 4], classes) == {0: [1, 2, 3, 4], 1: []}
