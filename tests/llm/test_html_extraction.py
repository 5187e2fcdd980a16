"""Tests for wrapper induction and article extraction on synthetic sites with known ground truth."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_extraction import extract_main_text, infer_wrappers, main_text
from tallyhouse.llm.html_tree import parse
from tallyhouse.llm.queries import page_texts
from tallyhouse.llm.wrappers import Term, generalise
from tests.building import row_multiset
from tests.llm.building import make_pages, make_prose, with_conflicting_columns

FRAGMENTS = [
    *"<div> </div> <p> </p> <h1> <li> <td> <article> x y < &#0; <!--".split(),
    "<a href>",
]
SITES = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<div class='share-bar'>Share {noise}</div><form><p>{noise}</p></form></article>"
    "<section id=comments>{comments}</section></main><aside><p>{noise}</p></aside><footer>{noise}</footer>",
    "meaningless classes": "<div class=a>{menu}</div>{notice}<div class=b><div class=c><p>{noise}</p></div>"
    "<div class=d><h1>{title}</h1>{body}<div class=e>Thanks for reading!</div></div>"
    "<div class=f><h3>Readers say</h3>{comments}</div></div><div class=g>All rights reserved</div>",
    "no classes": "<div>{menu}</div>{notice}<div><h1>{title}</h1>{body}</div><div>{comments}</div><div>{noise}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}<tr><td>All rights reserved</table>",
    "wrapped": "<form><div class='page with-sidebar'><div class=top><h1>{title}</h1></div><div class=text>{body}</div>"
    "<div class=sidebar>{noise}</div></div></form>",
    "comments inside": "<div class=x><h1>{title}</h1>{body}<div class=y>{comments}</div></div>",
}


def render_site_page(template: str, number: int) -> tuple[str, str]:
    title = make_prose((number, "title"), 4)
    blocks = [
        make_prose((number, n), 5 + 9 * (number % 4)) for n in range(1 + number % 7)
    ]
    block_templates = [
        "<p>{}</p>",
        "<p>\n {}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    body = "".join(
        block_templates[i * number % 5].format(block) for i, block in enumerate(blocks)
    )
    comments = (
        f"<div class=z><div>user{n}</div><p>{make_prose((number, n, 'c'), 40)}</p></div>"
        for n in range(number % 5)
    )
    html = template.format(
        title=title,
        body=body
        + f"<div class='ad-slot'>{make_prose(-number, 9)}</div>" * (number % 2),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{make_prose((n, number), 3)}</a>" for n in range(9)
        )
        + "</ul>",
        notice="<div><p>We use cookies, as everybody does, and this is how we say so.</p></div>"
        * (number % 3 == 0),
        noise=make_prose((number, "noise"), 30),
        comments="".join(comments),
    )
    return html, "\n".join([title, *blocks])


def learn_wrapper(*htmls: str) -> Term:
    wrapper, *other_trees = (parse(html)[0] for html in htmls)
    for tree in other_trees:
        generalise(wrapper, tree)
    return Term.from_bytes(wrapper.to_bytes())


@pytest.mark.parametrize(
    ("htmls", "expression"),
    [
        (["<h1>a</h1>", "<nav></nav><h1>b</h1>"], "(<nav></nav>)?<h1>#text</h1>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>#text</div><div>#text</div>"),
        (["<div>a</div>", "<div>a</div><div>b</div>"], "(<div>#text</div>)+"),
        (["<dt>a<dd>b<dt>c<dd>d"], "((<dt>#text</dt>)+(<dd>#text</dd>)*)+"),
        (
            ["<p>a</p><h2>b</h2>", "<h2>b</h2><p>a</p>"],
            "((<p>#text</p>)?(<h2>#text</h2>)?)+",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(htmls, expression):
    assert learn_wrapper(*htmls).expression() == f"<html>{expression}</html>"


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_every_site_page(site):
    htmls, articles = zip(
        *(render_site_page(SITES[site], number) for number in range(30))
    )
    wrapper = learn_wrapper(*htmls)
    assert [main_text(html, wrapper) for html in htmls] == list(articles)


@pytest.mark.parametrize("copies", [1, 2, 9])
def test_extracts_text_from_single_article_host(copies):
    html, article = render_site_page(SITES["semantic"], 4)
    assert main_text(html, learn_wrapper(*[html] * copies)) == article


def test_page_without_article_returns_empty_text():
    wrapper = learn_wrapper(
        *(
            render_site_page(SITES["meaningless classes"], number)[0]
            for number in range(9)
        )
    )
    boilerplate_html = "<div class=b><div class=c><p>side</p></div></div><div class=g>All rights reserved</div>"
    assert main_text(boilerplate_html, wrapper) == ""
    assert main_text("<nav>menu</nav><article></article><footer>end</footer>") == ""


@pytest.mark.parametrize(
    "unclosed", ["<div/>" * 120, "<div>" * 5000, "<blockquote>" * 500], ids=len
)
def test_removes_boilerplate_at_any_nesting_depth(unclosed):
    html = f"""{unclosed}<nav><div><p>menu</p></div></nav><article><h1>Title</h1><p>one</p>
        <div class=ad><p>buy</p></div><div>two</div></article><div id=comments><p>first</p></div><footer>end</footer>"""
    assert (
        main_text(html)
        == main_text(html, learn_wrapper(html, html))
        == "Title\none\ntwo"
    )


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    html = """<title>no</title><script>a="</p>"</script><STYLE>p{}</style ><!-- <p>no</p> --><article>
        <p title="a > b">one&nbsp;<b>bo</b>ld\t&amp;lt; &#x1F4E6; 1 < 2<br>two
        <p hidden>no</p><svg/><p>three<a href="x"""
    assert main_text(html) == "one bold &lt; \U0001f4e6 1 < 2\ntwo\nthree"


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_malformed_html_yields_subset_of_its_text_blocks(htmls):
    wrapper = learn_wrapper(*htmls)
    assert all(
        not Counter(main_text(html, wrapper).splitlines()) - Counter(parse(html)[1])
        for html in htmls
    )


def label(number: int) -> str:
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_large_wrapper_does_not_drop_text():
    names = list(map(label, range(1100)))
    htmls = [
        f"<article><p>{name}</p><div class={name}>own {name}</div></article>"
        for name in names
    ]
    wrapper = learn_wrapper(*htmls)
    assert (
        len(list(wrapper.walk())) == 4 + 2 * len(names)
        and main_text(htmls[3], wrapper) == "xd\nown xd"
    )


@pytest.mark.parametrize(("layouts", "boxes"), [(1, 1100), (12, 300)])
def test_learns_all_host_layouts_regardless_of_size(spark, layouts, boxes):
    def make_case(layout, number):
        boilerplate = "".join(
            f"<div class={label(box)}><a href=/>{layout} {box}</a></div>"
            for box in range(boxes)
        )
        title = make_prose((layout, number, "title"), 4)
        body = make_prose((layout, number), 30)
        article = f"<div class=text><h1>{title}</h1><p>{body}</p><div>Thanks for reading!</div></div>"
        html = f"<div class={label(layout)}>{boilerplate}{article}</div>"
        return f"http://large.example/{layout}/{number}", html, f"{title}\n{body}"

    cases = [
        make_case(layout, number) for layout in range(layouts) for number in range(4)
    ]
    cases += [
        ("http://large.example/", None, ""),
        ("http://small.example/", "<p>a", "a"),
        (None, "<p>b", "b"),
    ] * 2
    pages_df = with_conflicting_columns(
        make_pages(spark, ((None, url, html) for url, html, _ in cases)),
        "share wrapper page",
    )
    assert row_multiset(extract_main_text(pages_df), "url", "text") == Counter(
        (url, text) for url, _, text in cases
    )
    assert sorted(infer_wrappers(pages_df.coalesce(1)).collect()) == sorted(
        infer_wrappers(pages_df.repartition(5)).collect()
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    templates = {
        "marked": "<div>Served at {time}</div><article>{body}<div>Thanks!</div></article>",
        "plain": "<nav>Served at {time}</nav><div>{body}<div>Thanks!</div></div>",
        "titled": "<div class=a>Served at {time}</div><div class=b><h1>{title}</h1>{body}<div>Thanks!</div></div>",
    }
    cases = []
    for site, template in templates.items():
        for num_copies, num_unique in [(2, 1), (10, 20)]:
            for time, number in enumerate(
                [0] * num_copies + [*range(1, num_unique + 1)]
            ):
                title, text, bullets = (
                    make_prose((number, "title"), 4),
                    make_prose(number, 60),
                    ["A point"] * (number == 0),
                )
                body = f"<p>{text}</p>" + "".join(
                    f"<ul><li>{bullet}</ul>" for bullet in bullets
                )
                html = template.format(time=time, title=title, body=body)
                article = "\n".join([title] * (site == "titled") + [text, *bullets])
                cases.append(
                    (
                        f"http://{site}{num_copies}.example/{number}?utm_source={time}",
                        html,
                        article,
                    )
                )
    extracted_df = extract_main_text(
        make_pages(spark, ((None, url, html) for url, html, _ in cases))
    )
    assert row_multiset(extracted_df, "url", "text") == Counter(
        (url, text) for url, _, text in cases
    )


def test_learns_wrappers_across_partitions_and_handles_edge_cases(spark):
    cases = [
        (
            f"https://{site.replace(' ', '-')}.example/{number}",
            *render_site_page(template, number),
        )
        for number in range(24)
        for site, template in SITES.items()
    ]
    cases += [
        (None, "<p>no host", "no host"),
        ("http://table.example/", None, ""),
        ("nonsense", "", ""),
    ] * 2
    cases += [
        ("http://deep/", "<div>" * 20_000 + "a<p>b", "a\nb"),
        ("http://long/", "<p>a<h2>b</h2>" * 20_000, "\n".join("ab" * 20_000)),
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, ((None, url, html) for url, html, _ in cases)),
        "host wrapper page text",
    )
    extracted_df = extract_main_text(pages_df)
    assert (
        extracted_df.columns == pages_df.columns
        and infer_wrappers(pages_df).count() == len(SITES) + 2
    )
    assert row_multiset(extracted_df, "url", "text", "host") == Counter(
        (url, text, "theirs") for url, _, text in cases
    )
    assert extract_main_text(make_pages(spark)).isEmpty()


def test_full_crawl_matches_reference(spark, small_extract):
    def extract_reference_text(html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    rows = pq.read_table(f"{small_extract}/pages.parquet").to_pylist()
    assert row_multiset(page_texts(spark, small_extract), "page_id", "text") == Counter(
        (row["page_id"], extract_reference_text(row["html"])) for row in rows
    )
