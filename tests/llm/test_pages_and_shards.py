import zlib

from salesframe.llm.page_text import extract_text, visible_text
from salesframe.llm.slot_sharding import RECORD_BYTES, balanced_map, rebalanced_map, shard_documents

PAGE = """<html><head><title>no</title><style>.ad{display:none}</style></head><body><h1>Head</h1><p>One <b>two</b>
 three<p>Next<br>line<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul><div class="x ad">no</div><div hidden>no</div>
<table><caption>Prices<tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table>after<pre>  keep
   this</pre><p style="display: none">no</p>&copy; x &amp; y<script>no()</script></body></html>"""


def test_visible_text_keeps_the_layout():
    assert visible_text(PAGE).split("\n") == [
        "Head", "", "One two three", "", "Next", "line", "", "- a", "- b", "  3. x", "  4. y", "- c", "",
        "Prices", "Name       Qty", "Apple pie  3", "", "after", "", "  keep", "   this", "", "© x & y",
    ]


def test_head_ends_where_the_body_begins():
    head = "<html><head><meta charset=utf-8><title>no</title><noscript><img alt=no></noscript>\n"
    assert visible_text(head + "<h1>Hello</h1><p>text") == "Hello\n\ntext"
    assert visible_text(head + "Hello <b>there</b><p>text") == "Hello there\n\ntext"
    assert visible_text(head + "<head><style>no</style><a>Hello</a></head>text") == "Hellotext"
    assert visible_text(head + "<script>no</script></head><p>text") == "text"


def test_style_rules_hide_as_on_a_screen():
    def shown(css, body='<p class="a b" id=c>text', media="all"):
        return visible_text(f"<style media='{media}'>{css}</style>{body}") == "text"

    hide = ".a { display: none }"
    assert not shown(hide) and not shown("@media screen { %s }" % hide) and not shown("@media (min-width: 600px) { %s }" % hide)
    assert shown("@media print { %s }" % hide) and shown("@media (max-width: 600px) { p {} %s }" % hide) and shown(hide, media="print")
    assert shown(hide + ".a.b { display: block }") and shown(".a.b { display: block }" + hide) and shown(hide + "p.b { display: block }")
    assert shown(hide + ".b { display: block }") and not shown(".b { display: block }" + hide) and not shown(hide + "p { display: block }")
    assert not shown(".a { display: none !important } #c { display: block }") and not shown(hide + ".a:hover { display: block }")
    assert shown(hide + "/* } */ div > .a { display: block }", "<div><p class=a>text") and not shown(hide + "div > .a { display: block }")
    assert not shown("p { &.a { display: none } }") and shown("ul { .a { display: none } }")
    assert shown(hide + "@media (min-width: 9em) { .md\\:a { display: block } }", "<p class='a md:a'>text")
    assert shown("} { , > {display:none} .a { color: red; content: '}' ")


def test_pages_may_be_nested_to_any_depth():
    hidden = "<script>no</script><p hidden>no</p>"
    assert visible_text("<div>" * 250 + hidden + "hi") == "hi"
    assert visible_text("<ul><li>" * 1500 + hidden + "hi").endswith("- hi")
    assert visible_text("<b>" * 100_000 + "hi" + "</i></b>" * 100_000 + "!") == "hi!"


def test_cells_over_several_rows_keep_their_columns():
    table = "<table><tr><td rowspan=2>a<td>b<td rowspan=0>c<tr><td>d<tr><td>e<td colspan=2>f<tr><td>g</table>"
    assert visible_text(table).split("\n") == ["a  b  c", "   d", "e  f", "g"]


def test_breaks_and_folded_details():
    assert visible_text("one<br><br>two<br> <br>three<br>four") == "one\n\ntwo\n\nthree\nfour"
    assert visible_text("<details>no<summary>More</summary><p>no</details><details open><p>text</details>") == "More\n\ntext"


def test_texts_of_drawings_and_maps_are_shown():
    drawing = "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><g><text>Jan <tspan>5</tspan></text><text>Feb</text></g></svg>"
    assert visible_text(f"<p>Sales</p>{drawing}<map name=m><area alt=no><a>North</a></map>") == "Sales\n\nJan 5\nFeb\nNorth"
    assert visible_text("<p><desc>text</desc>") == "text"


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain"), (4, "<div>" * 5000 + "deep"), (5, "</p></td><li>x<table><td>y"), (6, "<p>a\0b&#0;<!-- c"), (1, None)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert len(rows) == 7 and text[1] is None and text[2] == "" and text[3] == "plain" and text[4] == "deep"
    assert text[5] == "- x\n\n  y"


def test_shards_have_equal_bytes_and_gapless_places(spark, odd_documents, no_documents):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('é', cast(id % 97 as int)) as text")
    rows = shard_documents(docs, 8).toPandas()
    totals = rows.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() < 1.02 * totals.min()
    for frame in (rows, shard_documents(odd_documents, 3).toPandas()):
        for _, shard in frame.groupby("shard"):
            assert sorted(shard.slot) == list(range(len(shard)))
    for r in rows.itertuples():
        raw = ("é" * (r.doc_id % 97)).encode()
        assert (r.size, r.text_crc32) == (len(raw) + RECORD_BYTES, zlib.crc32(raw))
    assert shard_documents(no_documents, 4).count() == 0


def test_new_shard_takes_slots_and_others_keep_theirs():
    sizes = [100 + k % 7 for k in range(1000)]
    old = balanced_map(sizes, 9)
    new = rebalanced_map(old, sizes, 10)
    moved = [k for k in range(1000) if old[k] != new[k]]
    loads = [sum(s for s, shard in zip(sizes, new) if shard == n) for n in range(10)]
    assert len(moved) < 130 and max(loads) - min(loads) < 300
    fewer = rebalanced_map(new, sizes, 9)
    assert set(fewer) == set(range(9)) and all(a == b for a, b in zip(new, fewer) if a != 9)
