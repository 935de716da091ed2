"""Test main text extraction on synthetic sites with known article content."""

import json
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.html import templates
from ledgerflow.llm.html.extraction import extract_main_text
from ledgerflow.llm.html.page import Page
from ledgerflow.llm.html.slots import Template, extract_main_blocks
from ledgerflow.operators.frames import create_literal_df
from tests.llm.corpora import sort_rows, prose, read_rows

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>{0}</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-box">{1}</div></article>
        <section id=comments><article><p>{long}</p></article></section></main>
        <footer>{2}</footer>""",
    "unnamed": """<div>Welcome, {0}</div><div><div><h1>{title}</h1>{body}<p>Thanks for reading.</p>
        </div><div><p>{1}</p></div></div><div><h3>Readers say</h3><p>{2}</p></div>""",
    "opaque": """<div class=k1>{0}</div><div class=k2><h1>{title}</h1><div class=k3>{body}</div>
        <div class=k4><p>{1}</p></div></div><div class=k5>We store what you do here.</div>""",
    "rotating": """<title>{title} | Site</title><div class=x1><h2>{title}</h2>{body}
        <div class=x2><p>{advert}</p></div></div>
        <div class=x3><p>{0} {1} {2}</p><p>{2}</p></div>""",
    "tables": """<form><table><tr><td><a href=/a>{0}</a><td><h1>{title}</h1>{body}<td>{1}</table>
        </form><center>{2}</center>""",
    "records": """<title>Site: {title}</title><div id=t><h1>Site</h1></div>
        <div id=c><h2>{title}</h2>{body}<div id=r><h3>Your turn</h3>
        <div class=u><p>{long}</p></div><div class=u><p>{0}</p></div></div></div>""",
    "outweighed": """<div class=a1><h1>{title}</h1>{body}</div><div class=a2>
        <div class=a3><p>{long}</p></div><div class=a3><p>{long} {0}</p></div></div>""",
}
# Layouts where the article also has boilerplate markers, or a heading is the only signal.
MISLEADING_LAYOUTS = [
    "<header>S</header><div class=post><div class=post-header><h1>{title}</h1></div>{body}</div>",
    "<header><h1>Site</h1></header><article><header><h2>{title}</h2></header>{body}</article>",
    "<article><header><div class=inner><h1>{title}</h1></div></header>{body}</article>",
    "<div class=with-sidebar><div><h2>{title}</h2>{body}</div><div class=side>{long}</div></div>",
    "<div class=has-sidebar><h1>{title}</h1>{body}</div><section class=comments>{long}</section>",
    "<article class='post tag-cookies'><h1>{title}</h1>{body}</article><aside>{long}</aside>",
    "<form><div><a href=/>Home</a></div><div id=content><h2>{title}</h2>{body}</div></form>",
    "<article><h1 id=social-media-and-cookies>{title}</h1>{body}</article>",
    "<div class=content><h1 class=page-header>{title}</h1>{body}</div>",
    "<article><h1>{title}</h1>{body}<section><h3>2 Comments</h3><p>{long}</section></article>",
    "<h1>{title}</h1>{body}<div id=disqus_thread>no</div><div aria-hidden=true>no</div>",
    "<aside><h3><a href=/x>{title}</a></h3><p>{long}</aside><div><h2>{title}</h2>{body}</div>",
]


def alone(html):
    return [block.text for block in extract_main_blocks(Page(html), Template(None))]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;\n  b&#33; &lt;p&gt;</p><P>c<b>d</b><br>e", ["a & b! <p>", "cd e"]),
        (
            '<title>t</title><script>x="</p><p>no"</script><p title="a>b">yes<!-- <p>no -->',
            ["yes"],
        ),
        (
            "<p>1 < 2<p hidden>no<p style='display: none'>no<p>3<style>p{}",
            ["1 < 2", "3"],
        ),
        (
            "<p>keep <span class=ad>buy</span>this <button>now</button>text</p>",
            ["keep this text"],
        ),
        (
            "<article><h1>T</h1><ul><li>one<li>two</ul><aside>no</aside></article>",
            ["T", "one", "two"],
        ),
        (
            "<ul><li><a href=/>Home</a></ul><p><a href=/x>A link</a></p><p>Text",
            ["A link", "Text"],
        ),
        (
            "<div class='has-sidebar'><h1>T</h1><p>Text</p></div></div></span>",
            ["T", "Text"],
        ),
        (f"big &#{'9' * 5000};", ["big \ufffd"]),
        (
            "<p>keep <span class=ad><span>buy</span> it now</span><span>this</span>",
            ["keep this"],
        ),
        (
            "<article><p>Text</p><video>Your browser cannot play this.</video></article>",
            ["Text"],
        ),
        ("<h1>T</h1><blockquote><a href=/x>A quote</a></blockquote>", ["T", "A quote"]),
        ("<title>Site</title><header><h1>Site</h1></header><p>Text", ["Text"]),
        ("plain words", ["plain words"]),
        ("<nav>only a menu</nav><div", []),
    ],
)
def test_parses_markup_like_a_browser(html, blocks):
    assert alone(html) == blocks


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_preserves_article_despite_boilerplate_markers(layout):
    html = layout.format(
        title="A headline", body="<p>One.</p><p>Two.</p>", long="other " * 200
    )
    assert alone(f"<title>A headline | Site</title>{html}") == [
        "A headline",
        "One.",
        "Two.",
    ]


def test_extracts_sections_after_headline_section():
    paragraphs = [prose(random.Random(seed), 150) for seed in range(8)]
    sections = "</section><section>".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    assert alone(f"<main><section><h1>T</h1>{sections}</section></main>") == [
        "T",
        *paragraphs,
    ]


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert alone("<div>" * 20_000 + "deep") == ["deep"]
    assert len(alone("<p>again" * 50_000)) == 50_000


def test_token_class_overlapping_higher_priority_class_is_invalid():
    page = Page("<div class=a>x</div><div class=b>y</div>")
    _, open_a, x, close_a, _, y, *_ = page.tokens
    classes = [
        {
            "tokens": tokens,
            "prose": [1, 0],
            "is_stock": [False, False],
            "is_single": True,
        }
        for tokens in ([open_a, close_a], [x, y])
    ]
    assert set(Template(json.dumps(classes)).valid_tokens(page)) == {open_a, close_a}


def test_extracts_only_article_text_from_each_site(either_spark):
    rng = random.Random(0)
    common_line = prose(rng, 12)
    rows, expected = [(1, None, "<p>no host"), (None, "http://empty.test/", None)], [
        "no host",
        "",
    ]
    for host, layout in LAYOUTS.items():
        for page_index in range(12):
            blocks = [prose(rng, rng.randint(5, 80)) for _ in range(rng.randint(2, 6))]
            blocks += [common_line] * (page_index % 3 == 0)
            body = "".join(f"<p>{block}</p>" for block in blocks[1:])
            fillers = (prose(rng, 8) for _ in range(3))
            extras = {
                "long": prose(rng, 900),
                "advert": f"Buy item {page_index % 4} today",
            }
            html = layout.format(*fillers, title=blocks[0], body=body, **extras)
            rows.append((len(rows), f"https://{host}.test/{page_index}", html))
            expected.append("\n\n".join(blocks))
    boilerplate_html = LAYOUTS["opaque"].format("", "", title="", body="")
    rows.append((len(rows), "https://opaque.test/no-article", boilerplate_html))
    expected.append("")
    rows += [(7, "https://copies.test/", "<h1>Same</h1><p>on every page</p>")] * 4
    expected += ["Same\n\non every page"] * 4

    pages_df = create_literal_df(
        either_spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    actual = extract_main_text(
        pages_df.withColumns({"host": F.lit(1), "template": F.lit(1)})
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected)
    )


def article(rng, num_paragraphs=3):
    return [prose(rng, 6), *(prose(rng, 60) for _ in range(num_paragraphs))]


def render_page(rng, layout, blocks, tag="p", advert=""):
    body = "".join(f"<{tag}>{block}</{tag}>" for block in blocks[1:])
    fillers = (prose(rng, 8) for _ in range(3))
    return (
        LAYOUTS[layout].format(*fillers, title=blocks[0], body=body, advert=advert),
        blocks,
    )


def find_misextracted_pages(spark, pages):
    rows = [
        (page_id, f"https://one.test/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    pages_df = create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    actual = sorted(extract_main_text(pages_df).collect())
    assert len(actual) == len(pages)
    return [
        row.page_id for row in actual if row.text != "\n\n".join(pages[row.page_id][1])
    ]


def test_long_duplicate_pages_do_not_break_extraction_for_host(spark):
    rng = random.Random(0)
    long_article = article(rng, 600)
    short_article = article(rng)
    common_line = prose(rng, 12)
    pages = [render_page(rng, "opaque", article(rng)) for _ in range(20)]
    pages += [
        render_page(rng, "opaque", [*article(rng), common_line]) for _ in range(4)
    ]
    pages += [render_page(rng, "opaque", long_article)] * 3
    pages += [
        render_page(rng, "opaque", [prose(rng, 6), *long_article[1:]]) for _ in range(3)
    ]
    pages += [render_page(rng, "opaque", short_article, tag="blockquote")] * 10
    assert find_misextracted_pages(spark, pages) == []


def test_preserves_unique_text_in_rotating_boilerplate_slot(spark):
    rng = random.Random(0)
    pages = [
        render_page(rng, "rotating", article(rng), advert=f"Buy {n % 4}")
        for n in range(40)
    ]
    html, blocks = render_page(rng, "rotating", article(rng), advert="A footnote.")
    assert (
        find_misextracted_pages(spark, pages + [(html, [*blocks, "A footnote."])] * 3)
        == []
    )


@pytest.mark.parametrize("is_split", [False, True])
def test_learns_templates_from_rare_layouts_but_not_near_duplicates(
    spark, monkeypatch, is_split
):
    if is_split:
        monkeypatch.setattr(templates, "_PAGES_PER_TEMPLATE", 0)
    rng = random.Random(0)
    pages = [
        render_page(rng, layout, article(rng))
        for layout in ["opaque"] * 100 + ["unnamed"] * 5
    ]
    pages += [
        render_page(rng, "rotating", article(rng), advert=f"Buy {n % 2}")
        for n in range(6)
    ]
    shared_prefix = article(rng, 2)
    for _ in range(3):
        pages.append(
            render_page(
                rng, "opaque", [*shared_prefix, prose(rng, 90)], tag="blockquote"
            )
        )
    assert find_misextracted_pages(spark, pages) == []


def test_page_texts_report_matches_article_elements(spark, sample_dir):
    actual = {
        row.page_id: row for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page_id, html in read_rows(sample_dir, "pages", "page_id", "html"):
        article_html = html.partition("<article>")[2].partition("</article>")[0]
        text = "\n\n".join(block.text for block in Page(article_html).blocks)
        assert (actual[page_id].text, actual[page_id].n_chars) == (text, len(text))
