"""All pages here are synthetic test data, some with deliberately malformed markup."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quilltally.llm import jobs, site_templates
from quilltally.llm.html_tree import parse_page
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

LONG_TEXT = generate_text(0, 200)

SINGLE_PAGES = {
    None: "",
    "": "",
    "bare  text": "bare text",
    "<p>a &amp;lt; &#x1F600;&nbsp;b<b>o</b>ld\n<p> two<br>three": "a &lt; 😀 bold\ntwo\nthree",
    "<title>T</title><script>'<p>x'</script><style>p{}</style><!-- c --><p>a<i hidden>x</i>": "a",
    "<nav>Home</nav><div class='ad'>Buy</div><footer>Legal</footer>": "",
    "<article><h1>T</h1><ul><li>a<li>b<ol><li>c</ol></ul>d</article><p>x": "T\na\nb\nc\nd",
    "<article><table><tr><td>a<td>b<tr><td><a href=x>c</a></table></div></b>d": "a\nb\nc\nd",
    "<article><header><h1>T</h1></header><p>a</p><aside>x</aside><form>x</form><p>b": "T\na\nb",
    f"<article><p>a</p></article><section id=comments><article><p>{LONG_TEXT}</article></section>": "a",
    f"<main><article><h1>T</h1><p>a</article><article><h2>More</h2><p>{LONG_TEXT}</article>": "T\na",
    "<form><header><h1>Site</h1></header><main><h2 id=comments>T</h2><p>a</main></form>": "T\na",
    "<div class='page has-sidebar'><div class=leftSidebar>x</div><div><p>a<p>b</div></div>": "a\nb",
    "<div><a href=1>Home</a> | <a href=2>News</a></div><p>see <a href=3>this</a>": "see this",
    f"<div><h1>T</h1><p>{LONG_TEXT}</div><div><h3>Readers</h3><p>{LONG_TEXT} x</div>": f"T\n{LONG_TEXT}",
    f"<div><h1>T</h1></div><div><p>{LONG_TEXT}<p>b</div>": f"T\n{LONG_TEXT}\nb",
    "<div class=post-header><h1>T</h1></div><div><p>a<p>b</div>": "T\na\nb",
    f"<div><h1>T</h1><p>{LONG_TEXT}</div><div><article><p>A teaser</article></div>": f"T\n{LONG_TEXT}",
    f"<table><tr><td><a href=1>Home</a><td><h1>T</h1><p>{LONG_TEXT}<td><p>Offer</table>": f"T\n{LONG_TEXT}",
    f"<div><h1>T</h1><p>By Ann</div><div><p>{LONG_TEXT}</div>": f"T\nBy Ann\n{LONG_TEXT}",
    f"<div><h1>T</h1><p>{LONG_TEXT}</div><div>Offer</div><p>Legal": f"T\n{LONG_TEXT}",
    "<pre>x = 1 <span class=comment># one</span></pre>": "x = 1 # one",
    f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \N{REPLACEMENT CHARACTER}",
    "<p>1 < 2 " + "<a " * 50_000: "1 < 2",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p><b>line" * 20_000: "\n".join(["line"] * 20_000),
}


def extract(spark, rows, **options):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return site_templates.extract_main_text(add_conflicting_columns(pages), **options)


def test_extracts_exact_article_text_from_sample_pages(spark, test_data):
    expected = []
    for page_id, url, page in read_sample_rows(test_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    result = jobs.page_texts(spark, test_data / "sf0.01")
    assert collect_sorted_rows(result, "page_id", "url", "text", "n_chars") == expected


def test_pages_without_url_use_markup_heuristics(spark):
    rows = [(page_id, None, page) for page_id, page in enumerate(SINGLE_PAGES)]
    texts = collect_sorted_rows(extract(spark, rows), "page_id", "text")
    assert texts == list(enumerate(SINGLE_PAGES.values()))
    assert collect_sorted_rows(extract(spark, [])) == []


def test_removes_per_host_boilerplate_without_markup_hints(cluster_like_spark):
    notice = "<p>We value your privacy.</p>"
    stock_sentence = "<p>A stock sentence.</p>"
    rows, expected = [], []

    def add_page(url, page, expected_text):
        rows.append((len(rows), url, page))
        expected.append((len(expected), expected_text))

    for n in range(30):
        body = (
            f"<h1>Title {n}</h1><p>{generate_text(n, 9)}</p>{stock_sentence * (n < 9)}"
        )
        widgets = (
            f"<div>Offer {n % 5}</div><div><h3>Readers say</h3><p>Remark {n}</p></div>"
        )
        page = (
            f"<div id=x{n}><p>{LONG_TEXT}</p></div><div>{body}{widgets}{notice}</div>"
        )
        text = f"Title {n}\n{generate_text(n, 9)}" + "\nA stock sentence." * (n < 9)
        add_page(f"https://{('ONE', 'me@one')[n % 2]}.example:80/{n}", page, text)
        add_page(f"http://two.example/{n}", f"<article>{body}{notice}</article>", text)
    add_page(
        "http://three.example",
        f"<div><h1>T</h1>{notice}</div>",
        "T\nWe value your privacy.",
    )
    for n in range(8):
        add_page(
            f"http://copies.example/{n}",
            f"<nav>{n}</nav><p>one</p><p>two</p>",
            "one\ntwo",
        )
        add_page(
            f"http://versions.example/{n}",
            f"<article><h1>T</h1><p>a<p>{n}",
            f"T\na\n{n}",
        )
    rows += [rows[0], (None, "no url", "<p>x")]
    result = extract(cluster_like_spark, rows, broadcast_bytes=0).toArrow()
    assert collect_sorted_rows(result, "page_id", "text") == sort_rows(
        [*expected, expected[0], (None, "x")]
    )
    assert collect_sorted_rows(result, "page_id", "template_chars")[2] == (
        1,
        len("Wevalueyourprivacy."),
    )


def test_subtree_keys_ignore_attributes_and_whitespace_but_not_path_or_order():
    def get_ul_key(page):
        return next(node.key for node in parse_page(page) if node.tag == "ul")

    assert get_ul_key("<ul><li>a</li><li>b</li></ul>") == get_ul_key(
        "<p>x<ul class=on>\n<li>a <li> b</ul>"
    )
    variants = [
        "<ul><li>a<li>b</ul>",
        "<ul><li>b<li>a</ul>",
        "<div><ul><li>a<li>b</ul>",
    ]
    assert len(set(map(get_ul_key, variants))) == 3


HTML_FRAGMENTS = """< > </ <! <![ ]]> <!-- --> &# &#x110000; <p> </p> <div> </div> <li> <td> <a </a> <html>
    </html> <body> <script> <svg> <br/> <div/> " = x <? <![if""".split()


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join))
def test_arbitrary_markup_parses_to_well_formed_tree(page):
    nodes = parse_page(page)
    for index, node in enumerate(nodes[1:], start=1):
        assert node.parent < index < node.end <= nodes[node.parent].end


def test_extracts_article_from_deeply_nested_wrappers_containing_text(spark):
    article = "<h1>Title</h1><p>First words.</p><p>Second words.</p>"
    html = "<div>" * 30_000 + article + "</div><div>x</div>" * 30_000
    page_df = spark.createDataFrame(
        [(1, None, html)], "page_id long, url string, html string"
    )
    extracted = site_templates.extract_main_text(page_df.coalesce(1))
    assert collect_sorted_rows(extracted, "text") == [
        ("Title\nFirst words.\nSecond words.",)
    ]
