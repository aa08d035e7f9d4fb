"""Test that full articles are extracted without boilerplate, with or without semantic markup.

All sites are synthetic test data.
"""

from __future__ import annotations

import html
import itertools
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loggrove.llm import html_extraction
from loggrove.session import get_checkpoint_root
from tests.helpers import create_df

SCHEMA = "page_id int, url string, html string"

SEMANTIC_LAYOUT = """<html><head><title>{title} | Site</title><style>p>b{{}}</style></head><body>
<header><h1>Site</h1><p>{noise}</p></header><nav><a href=/>{noise}</a></nav>
<div class="cookieNotice">{noise}</div><form><div class="layout has-sidebar"><main><article>
<header><h1>{title}</h1></header>{body}<div class="share-bar">{noise}</div>
<section id="comments">{comments}</section></article></main><aside>{noise}</aside></div></form>
<script>document.write("<p>{noise}</p>")</script><footer>{noise}</footer>"""

OPAQUE_CLASS_LAYOUT = """<title>{title}</title><div class=a1><a href=/>Home</a> <a href=/x>{noise}</a></div>
<div class=q><div class=k>{noise}</div><div class=w><h2>{title}</h2><div class=z>{body}
<p>Thanks for reading!</p></div></div><div class=u><h3>Readers say</h3>{comments}</div></div>
<div class=e>All rights reserved. {legal}</div>"""

BARE_DIV_LAYOUT = """<body>{banner}<div>{noise}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
<div><p>{legal}</p></div>"""

NESTED_LAYOUT = """<article><h1>{title}</h1><div class=r><h4>You may like</h4><p>{noise}</div>
<div class=b>{body}</div><div class=c><h3>2 comments</h3>{comments}</div></article>"""

TABLE_LAYOUT = (
    """<table><tr><td><p>{noise}<td><h1>{title}</h1>{body}<tr><td>{legal}</table>"""
)

DEEP_LAYOUT = """<div><h1>{title}</h1><nav>{noise}</nav><div class=comments>{comments}</div>{body}
<footer>{noise}</footer></div>"""

SIDE_COLUMN = "<div><p>{noise}</p><p>Also {noise}</p></div>"
MAIN_COLUMN = "<div><h1>{title}</h1>{body}</div>"
THREE_COLUMN_LAYOUT = SIDE_COLUMN + MAIN_COLUMN + SIDE_COLUMN

SPLIT_ARTICLE_LAYOUT = (
    "<h1>{title}</h1><div class=intro>{body}</div><div class=rest>{more}</div>"
)
BODY = "{title}|{body}"
LED = "{title}|{title}|{body}"
WHOLE = "{title}|{body}|{more}"
CLASS_NAMES = [
    "".join(letters) for letters in itertools.product("bcdfghjklm", repeat=4)
]
TEASERS = [
    f"Story {name} is one that you must not miss. " * 12 for name in CLASS_NAMES[:7]
]
COMMON_INGREDIENTS = ["salt", "flour", "butter"]


def build_row_layout(sidebars: list[str], article: str) -> str:
    """Build a layout with the article placed in the middle of the sidebars."""
    middle = len(sidebars) // 2
    return "".join([*sidebars[:middle], article, *sidebars[middle:]])


def build_sidebars_with_classes(n_sidebars: int) -> list[str]:
    return [
        SIDE_COLUMN.replace("<div", f"<div class={name}")
        for name in CLASS_NAMES[:n_sidebars]
    ]


def generate_site_pages(
    layout: str, host: str, n_pages: int, article_template: str = "{title}|{body}"
) -> list[tuple[str, str, str]]:
    """Return (URL, HTML, expected text) per page. Some articles are shorter than an ad or a comment."""
    rng = random.Random(host)

    def random_text(n_words: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))

    pages = []
    for page_index in range(n_pages):
        is_short = page_index in (5, 9, 13, 17)
        texts = {
            "title": [random_text(3)],
            "body": (
                [random_text(4)]
                if is_short
                else [random_text(30) for _ in range(rng.randrange(2, 12))]
            ),
            "more": [random_text(30) for _ in range(rng.randrange(1, 9))],
            "items": [random_text(3) for _ in range(rng.randrange(2, 6))],
        }
        comments = (
            f"<div><b>{random_text(1)}</b><p>{random_text(40)}</div>"
            for _ in range(page_index % 9)
        )
        page_html = layout.format(
            title=texts["title"][0],
            body="".join(f"<p>{text}</p>" for text in texts["body"]),
            more="".join(f"<p>{text}</p>" for text in texts["more"]),
            boxed="".join(
                f"<div class=text><p>{text}</p></div>" for text in texts["more"]
            ),
            items="".join(f"<li>{text}" for text in texts["items"]),
            links="".join(f"<li><a href=/>{text}</a>" for text in texts["items"]),
            comments="".join(comments),
            noise=random_text(12),
            own_name=CLASS_NAMES[page_index],
            teasers="".join(
                f"<p>{TEASERS[(page_index + n) % len(TEASERS)]}</p>" for n in range(3)
            ),
            staple=COMMON_INGREDIENTS[page_index % len(COMMON_INGREDIENTS)],
            banner="<div><p>We are closed today.</p></div>" * (page_index % 2),
            legal="The small print is long. " * 150,
        )
        texts["staple"] = [COMMON_INGREDIENTS[page_index % len(COMMON_INGREDIENTS)]]
        expected = article_template.format(
            **{name: "|".join(parts) for name, parts in texts.items()}
        )
        pages.append(
            (f"https://{host}/{page_index}", page_html, expected.replace("|", "\n\n"))
        )
    return pages


def generate_recrawls(
    layout: str, host: str, article_template: str = "{title}|{body}"
) -> list[tuple[str, ...]]:
    """Return three crawls of one page, each with a different time in place of the CRAWL placeholder."""
    (page,) = generate_site_pages(layout, host, 1, article_template)
    return [
        tuple(field.replace("CRAWL", f"1{n}:00") for field in page) for n in range(3)
    ]


UPDATE_TEXT = "Update at CRAWL: " + "the story goes on. " * 5 + "End."

# Layouts with misleading tags, classes or ids, each paired with its expected article template.
MISLEADING_LAYOUTS = {
    "state in a class": (
        "<h1>{title}</h1><p>{title}<div class='entry comments-open'>{body}",
        LED,
    ),
    "comment word on the text": (
        "<h1>{title}</h1><div class=section-comment>{body}{more}",
        WHOLE,
    ),
    "comments after such a text": (
        "<h1>{title}</h1><div class=section-comment>{body}{more}</div>"
        "<div class=reader-comments>{comments}</div>",
        WHOLE,
    ),
    "comments on a picture": (
        "<h1>{title}</h1><img><div id=comments>{comments}</div>",
        "{title}",
    ),
    "article in an article": (
        "<article><header><h1>{title}</h1><p>{title}</header><article>{body}</article>"
        "<article>{more}</article>",
        LED,
    ),
    "headline in the header": (
        "<header><h1>{title}</h1></header><div>{body}{more}",
        WHOLE,
    ),
    "headline in a page header": (
        "<div class=page-header><h1>{title}</h1></div><div>{body}",
        BODY,
    ),
    "site name in the header": ("<header><h1>Site</h1></header><div>{more}", "{more}"),
    "rubric in the header": ("<header><h1>{staple}</h1></header><div>{more}", "{more}"),
    "advert's heading": ("<div class=ad><h2>{noise}</h2></div><div>{more}", "{more}"),
    "lesser heading as headline": (
        "<div id=logo><h1>Site</h1></div><div class=t><h2>{title}</h2></div>"
        "<div class=b>{body}{more}</div>" + SIDE_COLUMN,
        WHOLE,
    ),
    **{
        f"role {role}": (
            f"<div role={role}><div class=top><h1>{{title}}</h1>{{body}}{{more}}</div>"
            "<div class=end><p>{title}</div></div>" + SIDE_COLUMN,
            WHOLE + "|{title}",
        )
        for role in ("main", "article")
    },
    "anchors": (
        "<article><h1>{title}</h1>{body}<h2 id=comments-in-code>Comments in code</h2>{more}"
        "<section id=related-work><h2>Related work</h2>{more}</section>"
        "<section id=related-posts><h2>Related posts</h2><p>{noise}</section>",
        "{title}|{body}|Comments in code|{more}|Related work|{more}",
    ),
    "announced furniture": (
        "<div><h1>{title}</h1>{body}<h3>Related articles</h3><ul>{links}</ul><div>{more}</div>"
        "<h3>3 Comments</h3><ol>{items}</ol><div><p>{noise}</div>",
        WHOLE,
    ),
    "comments or none": (
        "<div><h1>{title}</h1>{body}<h2>Comments</h2>{comments}</div>",
        BODY,
    ),
    "form around all": (
        "<form><div class=t><h2>{title}</h2></div><div>{body}{more}",
        WHOLE,
    ),
    "heading with an id": (
        "<article><h1>{title}</h1><h2 id=social-life>{title}</h2>{body}",
        LED,
    ),
    "section about comments": (
        "<article><h1>{title}</h1>{body}<h2>Comments</h2>{more}",
        "{title}|{body}|Comments|{more}",
    ),
    "quotation and film": (
        "<article><h1>{title}</h1>{body}<video>{noise}</video><audio/>"
        "<blockquote>{more}<footer>{title}</footer></blockquote><footer>{noise}</footer>",
        WHOLE + "|{title}",
    ),
}

SITES = {
    **{
        name: generate_site_pages(
            layout, f"misleading{i}.example", 20, article_template
        )
        for i, (name, (layout, article_template)) in enumerate(
            MISLEADING_LAYOUTS.items()
        )
    },
    "site name on a lone page": generate_site_pages(
        "<header><h1>Site</h1></header><div>{more}", "lone.example", 1, "{more}"
    ),
    "semantic": generate_site_pages(SEMANTIC_LAYOUT, "semantic.example", 12),
    "single": generate_site_pages(SEMANTIC_LAYOUT, "single.example", 1),
    "opaque": generate_site_pages(OPAQUE_CLASS_LAYOUT, "opaque.example", 20),
    "bare": generate_site_pages(BARE_DIV_LAYOUT, "bare.example", 20),
    "nested": generate_site_pages(NESTED_LAYOUT, "nested.example", 6),
    "two layouts": generate_site_pages(SEMANTIC_LAYOUT, "mixed.example", 200)
    + generate_site_pages(OPAQUE_CLASS_LAYOUT, "mixed.example", 8),
    "one in a thousand": generate_site_pages(SEMANTIC_LAYOUT, "large.example", 8000)
    + generate_site_pages(OPAQUE_CLASS_LAYOUT, "large.example", 8),
    "table": generate_site_pages(TABLE_LAYOUT, "table.example", 8),
    "rare columns": generate_site_pages(SEMANTIC_LAYOUT, "columns.example", 200)
    + generate_site_pages(THREE_COLUMN_LAYOUT, "columns.example", 6),
    "rare cells": generate_site_pages(SEMANTIC_LAYOUT, "cells.example", 200)
    + generate_site_pages(
        "<table><tr>" + THREE_COLUMN_LAYOUT.replace("div", "td"), "cells.example", 6
    ),
    "columns beside bare": generate_site_pages(BARE_DIV_LAYOUT, "plain.example", 60)
    + generate_site_pages(THREE_COLUMN_LAYOUT, "plain.example", 6),
    "row of columns": generate_site_pages(SEMANTIC_LAYOUT, "row.example", 20)
    + generate_site_pages(THREE_COLUMN_LAYOUT + SIDE_COLUMN * 5, "row.example", 4),
    "deep": generate_site_pages("<div>" * 1500 + DEEP_LAYOUT, "deep.example", 4),
    "copies": generate_site_pages(SEMANTIC_LAYOUT, "copies.example", 1) * 30
    + generate_site_pages(SEMANTIC_LAYOUT, "copies.example", 3),
    **{
        f"{n} columns": generate_site_pages(
            build_row_layout([SIDE_COLUMN] * (n - 1), MAIN_COLUMN), f"c{n}.example", 20
        )
        for n in (7, 50)
    },
    "columns without headline": generate_site_pages(
        build_row_layout([SIDE_COLUMN] * 6, "<div>{body}</div>"),
        "mute.example",
        20,
        "{body}",
    ),
    "classed columns": generate_site_pages(
        build_row_layout([SIDE_COLUMN] * 6, "<div>{body}</div>").replace(
            "<div", "<div class=col"
        ),
        "grid.example",
        20,
        "{body}",
    ),
    **{
        f"{n} labels": generate_site_pages(
            build_row_layout(
                build_sidebars_with_classes(n - 1),
                "<div class=x><h1>{title}</h1>{body}</div>",
            ),
            f"l{n}.example",
            20,
        )
        for n in (65, 500)
    },
    "own ids": generate_site_pages(
        "<div id={own_name}>" + THREE_COLUMN_LAYOUT, "ids.example", 20
    ),
    "split in main": generate_site_pages(
        f"<main>{SPLIT_ARTICLE_LAYOUT}</main>{SIDE_COLUMN}", "split.example", 6, WHOLE
    ),
    "split, one page": generate_site_pages(
        f"<main>{SPLIT_ARTICLE_LAYOUT}</main>{SIDE_COLUMN}", "split1.example", 1, WHOLE
    ),
    "split in body": generate_site_pages(
        SPLIT_ARTICLE_LAYOUT + "<div>{comments}</div>", "flat.example", 20, WHOLE
    ),
    "split after the headline's box": generate_site_pages(
        "<main><div class=top><h1>{title}</h1>{body}</div><div class=rest>{more}</div></main>",
        "top.example",
        20,
        WHOLE,
    ),
    "boxed paragraphs": generate_site_pages(
        SIDE_COLUMN + "<div><h1>{title}</h1>{boxed}</div><div>{comments}</div>",
        "boxed.example",
        20,
        "{title}|{more}",
    ),
    "comments in the article": generate_site_pages(
        "<article><h1>{title}</h1>{body}<div class=u><h3>Readers say</h3>{comments}",
        "inner.example",
        20,
    ),
    **{
        f"class word in {container}": generate_site_pages(
            f"<div class=ad>{{noise}}</div><h1>{{title}}</h1><{container}>{{body}}<p class=ad>{{noise}}",
            f"word{len(container)}.example",
            6,
        )
        for container in (
            'article class="post category-social"',
            "article class=social",
            "div id=promo",
        )
    },
    "links": generate_site_pages(
        "<ul>{links}</ul><article><h1>{title}</h1>{body}<ul>{links}</ul></article>",
        "links.example",
        6,
        "{title}|{body}|{items}",
    ),
    **{
        f"recurring headings in {tag}": generate_site_pages(
            f"<article><h1>{{title}}</h1>{{body}}<{tag} class=i><h2>Ingredients</h2><ul>{{items}}"
            f"</ul></{tag}><{tag} class=m><h2>Method</h2>{{more}}</{tag}><h2>Enjoy!</h2></article>",
            f"{tag}.example",
            10,
            "{title}|{body}|Ingredients|{items}|Method|{more}",
        )
        for tag in ("span", "div", "section")
    },
    "fact table": generate_site_pages(
        "<div><h1>{title}</h1><table><tr><th>Name<td>{title}<tr><td>Alias<td>{title}</table>{body}",
        "facts.example",
        10,
        "{title}|Name|{title}|Alias|{title}|{body}",
    ),
    "recrawls": generate_recrawls(
        "<div>At CRAWL</div><article><h1>{title}</h1>{body}", "r1.example"
    )
    + generate_recrawls("<div>{body}</div><div>At CRAWL</div>", "r2.example", "{body}")
    + generate_recrawls(
        "<div>{noise} CRAWL</div><div><h1>{title}</h1>{body}</div>", "r3.example"
    ),
    "retitled copies": generate_recrawls(
        "<article><h1>News at CRAWL</h1>{body}</article>",
        "live.example",
        "News at CRAWL|{body}",
    ),
    "recurring headline": generate_site_pages(
        "<div><h2>Site</h2></div><article><h1>Daily</h1>{body}",
        "daily.example",
        8,
        "Daily|{body}",
    ),
    "class word beside a column": generate_site_pages(
        "<h1>{title}</h1><div class=promo>{body}</div>" + SIDE_COLUMN,
        "beside.example",
        20,
    ),
    "headline in its own box": generate_site_pages(
        "<div class=t><h1>{title}</h1></div><div><div class=a>{body}</div><div class=b>{more}</div>"
        "</div>" + SIDE_COLUMN,
        "apart.example",
        20,
        WHOLE,
    ),
    "advert between parts": generate_site_pages(
        "<div><h1>{title}</h1><div class=a>{body}</div><div class=k>{noise}</div>"
        "<div class=b>{more}",
        "between.example",
        5,
        WHOLE,
    ),
    "fixed number of like parts": generate_site_pages(
        "<main><h1>{title}</h1><div>{body}</div><div>{more}</div></main>",
        "two.example",
        20,
        WHOLE,
    ),
    "short like part": generate_site_pages(
        "<main><h1>{title}</h1><div class=c><p>{title}</div><div class=c>{body}</div>"
        "<div class=c><ul>{items}</ul></div></main>",
        "three.example",
        20,
        "{title}|{title}|{body}|{items}",
    ),
    **{
        f"long teasers {position}": generate_site_pages(
            layout, f"{position}.teasers.example", 20, WHOLE
        )
        for position, layout in {
            "before": "<div>{teasers}</div><div><h1>{title}</h1>{body}{more}</div>",
            "after": "<main><div class=a><h1>{title}</h1>{body}{more}</div><div class=b>{teasers}",
            "between": "<div><h1>{title}</h1><div class=a>{body}</div><div class=k>{teasers}</div>"
            "<div class=b>{more}",
        }.items()
    },
    "recurring items": generate_site_pages(
        "<div><h1>{title}</h1><div class=i><ul><li>{staple}</ul></div><div class=m>{body}",
        "staples.example",
        20,
        "{title}|{staple}|{body}",
    ),
    "recurring box in the article": generate_site_pages(
        "<article><h1>{title}</h1>{body}<div class=n><p>{staple}</div>{more}",
        "note.example",
        20,
        "{title}|{body}|{staple}|{more}",
    ),
    "every story retitled": [
        (url, page_html.replace("<h1>", f"<h1>{n} "), f"{n} {article}")
        for url, page_html, article in generate_site_pages(
            f"<main>{SPLIT_ARTICLE_LAYOUT}</main>", "again.example", 4, WHOLE
        )
        for n in range(3)
    ],
    "small last part": generate_site_pages(
        "<main><div class=top><h1>{title}</h1>{body}{more}</div><div class=end><p>{title}</div>"
        "<div class=u>{comments}</div></main>" + SIDE_COLUMN,
        "coda.example",
        20,
        WHOLE + "|{title}",
    ),
    "revisions": generate_recrawls(
        f"<div><h1>{{title}}</h1><p>{UPDATE_TEXT}</p>{{body}}</div>",
        "revised.example",
        f"{{title}}|{UPDATE_TEXT}|{{body}}",
    ),
    "odd": [
        (None, "<div><div>first</div></div><center><div>other</div></center>", "first"),
        (None, "&#" + "0" * 5000 + "65;&#000000066", "AB"),
        (None, None, ""),
        ("http://semantic.example/none", "<nav>Menu</nav><footer>Bye</footer>", ""),
        ("no url", "", ""),
        (
            None,
            f"<title>Hi | Site</title><div><header><h2>Hi</h2></header><p>{'long ' * 30}end</div>",
            f"Hi\n\n{'long ' * 30}end",
        ),
        (
            None,
            "just < text &amp; 1 &lt; 2&nbsp;\n &#x1F642; &bogus;",
            "just < text & 1 < 2 🙂 &bogus;",
        ),
        (
            None,
            "<P title='a>b'>un<b>closed<p>one<br>line<br> <br>next<!-- <p>x",
            "unclosed\n\none line\n\nnext",
        ),
        (
            None,
            "<article><p>a <a href=x>link</a><ul><li>b<li>c</ul></div>d",
            "a link\n\nb\n\nc\n\nd",
        ),
        (None, "<div>" * 5000 + "deep &#" + "9" * 5000, "deep �"),
        (
            "http://long.example",
            "<article>" + "<h2>a</h2><p>b" * 20_000,
            "\n\n".join("ab" * 20_000),
        ),
    ],
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, list[str]]:
    site_pages = [(name, *page[:2]) for name, pages in SITES.items() for page in pages]
    rows = [
        (page_id, url, page_html, "clash")
        for page_id, (_, url, page_html) in enumerate(site_pages)
    ]
    pages_df = create_df(
        spark, rows, "page_id long, url string, html string, host string, text string"
    )
    texts_by_site = {name: [] for name in SITES}
    for row in sorted(html_extraction.extract_main_text(pages_df).collect()):
        assert (row.url, row.n_chars) == (site_pages[row.page_id][1], len(row.text))
        texts_by_site[site_pages[row.page_id][0]].append(row.text)
    return texts_by_site


@pytest.mark.parametrize("name", SITES)
def test_extracts_expected_articles(extracted, name):
    assert extracted[name] == [article for _, _, article in SITES[name]]


def test_checkpoint_row_size_does_not_grow_with_pages_per_host(spark):
    def measure_max_row_size(n_pages: int) -> int:
        checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
        existing_files = set(checkpoint_root.glob("*/*.parquet"))
        layout = "<div id={own_name}><p class={own_name}>{title}</div><div class={own_name}>{title}"
        pages = [
            (0, *page[:2])
            for page in generate_site_pages(layout, "hot.example", n_pages)
        ]
        html_extraction.extract_main_text(create_df(spark, pages, SCHEMA))
        tables = map(
            pq.read_table, set(checkpoint_root.glob("*/*.parquet")) - existing_files
        )
        return max(len(str(row)) for table in tables for row in table.to_pylist())

    assert measure_max_row_size(2000) < 1.1 * measure_max_row_size(50)


def test_handles_malformed_html_without_duplicating_words(spark):
    tags = "div p li ul td tr table a article main section h1 h3 header form nav script br".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad href>")
    ]
    fragments += [
        "<div>",
        "</div>",
        "word ",
        "long " * 20,
        "Comments",
        "<",
        "&#xD800;",
        '="',
    ] * 5
    rng = random.Random(2)
    html_docs = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)
    ]
    pages_df = create_df(
        spark,
        [(n, f"//{n % 7}.example", doc) for n, doc in enumerate(html_docs)],
        SCHEMA,
    )
    actual = html_extraction.extract_main_text(pages_df).collect()
    assert len(actual) == len(html_docs)
    assert all(
        row.text.count("word") <= html_docs[row.page_id].count("word") for row in actual
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "http://a.example", "<p>a"),
        (1, "http://a.example", "<p>a"),
        (None, None, "b"),
    ]
    pages_df = create_df(spark, rows, SCHEMA)
    actual_df = (
        html_extraction.extract_main_text(pages_df)
        .orderBy("text")
        .select("page_id", "text")
    )
    assert actual_df.collect() == [(1, "a"), (1, "a"), (None, "b")]
    assert html_extraction.extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, small_dir, limits):
    actual = dict(
        html_extraction.main_texts(spark, small_dir).select("page_id", "text").collect()
    )
    for page in pq.read_table(f"{small_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        expected = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert actual[page["page_id"]] == "\n\n".join(expected)
