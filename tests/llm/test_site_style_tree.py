import pytest

from termtrends.llm.site_style_tree import PageReader, extract_text


def _texts(spark, pages):
    table = spark.createDataFrame([(*page, "t", 1) for page in pages], "page_id long, url string, html string, text string, host int")
    return {row.page_id: row.text for row in extract_text(table).collect()}


@pytest.mark.parametrize("html,blocks", [
    ("<title>t</title><header>h</header><nav>n</nav><main><h1>A</h1><p>b &amp; c<br>d\n e<p>f</main><footer>g</footer>", ["A", "b & c d e", "f"]),
    ("<div class='side-bar sidebar'>x</div><div id=cookieNotice>y</div><div class=with-sidebar>z</div>", ["z"]),
    ("<article><header><h1>A</h1></header>B<section class=comments><article>no</article></section><form>q</form></article>", ["A", "B"]),
    ("<p>x</b>y <i>z<p>q</i> r<ul><li>s<li>t</ul>", ["xy z", "q r", "s", "t"]),
    ("<script>var a='</p>'; if (a<b) x</script><style>p{}</style><p>1 < 2<a title='>'>!</a>", ["1 < 2!"]),
    ("a<!-- b --><![if x]>c<!-- open <p>d", ["ac"]),
    ("", []), ("<p> \n </p>", []), ("cut <a hre", ["cut"]),
])
def test_blocks_of_a_page(html, blocks):
    assert PageReader().read(html).blocks == blocks


def test_hostile_markup_is_read_in_time():
    for part in ("<a ", "<!--", "<", "<a x='\"", "<div>", "<p>x", "<i></b>", "</x"):
        PageReader().read(part * 20_000)


def test_what_all_pages_of_a_site_share_is_cut(spark, words):
    # Invented pages whose template declares nothing: only the comparison of pages tells it from the text.
    page = "<body><div><b>Our site</b> - home, news, contact</div><div class=x><h1>{}</h1><p>{}</p><p>{}</p></div><div class=y>All rights kept</div>"
    pages = [(i, "https://u@Site.example:80/a", page.format(words(i, 4), words(i + 50, 30), words(i + 90, 20))) for i in range(12)]
    # Copies of one article under another host are no template, nor is a site with few pages.
    copies = [(100 + i, "http://copies.example/", "<body><div>Same text everywhere</div>") for i in range(40)]
    few = [(200 + i, "http://few.example/", page.format("a", i, "c")) for i in range(3)]
    found = _texts(spark, pages + copies + few)
    assert all(found[i] == "\n".join([words(i, 4), words(i + 50, 30), words(i + 90, 20)]) for i in range(12))
    assert all(found[100 + i] == "Same text everywhere" for i in range(40))
    assert found[200] == "Our site - home, news, contact\na\n0\nc\nAll rights kept"


def test_odd_pages(spark, words):
    long_page = "<p>" + "<p>".join(words(i, 50) for i in range(5000))
    pages = [(1, None, None), (2, "", ""), (None, "no url", "<p>x"), (3, "http://a.example", long_page), (3, "http://a.example", "<nav>only</nav>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = sorted((row.page_id or 0, row.text.count("\n")) for row in extract_text(table).collect())
    assert rows == [(0, 0), (1, 0), (2, 0), (3, 0), (3, 4999)]
    assert extract_text(table.limit(0)).count() == 0
