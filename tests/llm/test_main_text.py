import itertools
import random
import re
from html import unescape

from starlens.llm import main_text

SCHEMA = "page_id long, url string, html string, tree string, _host int"


def extracted(spark, rows):
    """Texts in order of page_id; each row is (url, html)."""
    pages = spark.createDataFrame([(i, *r, "own", 1) for i, r in enumerate(rows)], SCHEMA)
    found = sorted(main_text.extract_text(pages.repartition(3)).collect())
    assert [len(r.text) for r in found] == [r.n_chars for r in found]
    return [r.text for r in found]


def test_articles_of_marked_up_pages_come_out_whole(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    got = {r.page_id: r.text for r in main_text.extract_text(pages).collect()}
    assert len(got) == pages.count()
    for page in pages.collect():
        article = re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        blocks = [unescape(re.sub(r"</?b>|<br>", " ", b)) for b in re.split(r"</?(?:h1|p)>", article)]
        assert got[page.page_id] == "\n\n".join(" ".join(b.split()) for b in blocks if b.strip())


def test_text_that_a_hosts_pages_share_is_left_out(spark):
    def page(text, extra=""):  # unnamed divisions only; made up for the test
        return f"<div>Home News About</div>{extra}<div><h2>Title {text}</h2><p>About {text}</p><ul><li>{text}</li></ul></div><div>(c) Example</div>"

    def want(text):
        return f"Title {text}\n\nAbout {text}\n\n{text}"

    rows = [("http://a.example/1", page(t)) for t in ("one", "two", "three", "one")]  # the last is a copy
    rows += [("https://u@A.example:80/x", page("four", "<section><ul><li>only here</li></ul></section>"))]
    rows += [("http://b.example/", page("five")), ("http://b.example/", page("six")), (None, page("seven")), ("nonsense", page("eight"))]
    found = extracted(spark, rows)
    assert found[:4] == [want(t) for t in ("one", "two", "three", "one")]
    assert found[4] == "only here\n\n" + want("four")
    # Two pages, or no host at all, do not show what is constant.
    assert found[5:] == [f"Home News About\n\n{want(t)}\n\n(c) Example" for t in ("five", "six", "seven", "eight")]


def test_copies_of_one_page_do_not_make_its_text_a_template(spark):
    same = "<div>Menu</div><div>A story that was posted again and again</div>"
    assert extracted(spark, [("http://c.example/", same)] * 50) == ["Menu\n\nA story that was posted again and again"] * 50


def test_markup_that_names_its_part(spark):
    article = '<article><header><h1>Title</h1></header><p>Text<br>goes <b>on</b></p><aside>More</aside><div class="ad-slot">Buy</div>'
    html = f"""<html><head><title>T</title></head><body class="with-sidebar"><form><header>Site</header><div id='cookie-notice'>OK?</div>
        {article}<table><tr><td>a</td><td>b</td></tr></table><section class=comments><article>Me too</article></section></article>
        <div>Unnamed</div><noscript>Turn it on</noscript></form><footer>End</footer>"""
    hostile = ["", None, "<p>a &lt; b &amp;amp; c", "<p>open <a href=", "<!-- never closed <p>x", "a<script>x</p>", " \n ", "x" * 3_000_000]
    assert extracted(spark, [(None, h) for h in [html, *hostile]]) == [
        "Title\n\nText goes on\n\na b", "", "", "a < b &amp; c", "open", "", "a", "", "x" * 3_000_000,
    ]
    assert extracted(spark, []) == []


def _largest_matching(a, b):
    """Size of the largest matching of two trees (tag, children), by trying all choices."""
    if a[0] != b[0]:
        return 0
    best = 0
    for n in range(min(len(a[1]), len(b[1])) + 1):
        for x, y in itertools.product(itertools.combinations(a[1], n), itertools.combinations(b[1], n)):
            sizes = [_largest_matching(p, q) for p, q in zip(x, y)]
            best = max(best, sum(sizes))
    return 1 + best


def _written(tree):
    nodes = []

    def visit(node, parent):
        nodes.append(f"{parent}.{node[0]}")
        number = len(nodes) - 1
        for child in node[1]:
            visit(child, number)

    visit(tree, 0)
    return " ".join(nodes)


def test_tree_matching_is_the_largest():
    random.seed(7)

    def tree(depth):
        return (random.choice("ab"), [tree(depth - 1) for _ in range(random.randint(0, 3))] if depth else [])

    for _ in range(60):
        a, b = ("", [tree(2), tree(2)]), ("", [tree(2), tree(2)])
        partners = main_text.match_trees(_written(a), _written(b))
        assert sum(p >= 0 for p in partners) == _largest_matching(a, b)
        assert len({p for p in partners if p >= 0}) == sum(p >= 0 for p in partners)
