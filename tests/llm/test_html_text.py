"""Tests for main content extraction across HTML layouts. All pages are synthetic."""

import html
import re

from tests.comparison import assert_same_rows
from tests.llm.corpora import read_rows, table
from tillwright.llm import queries
from tillwright.llm.html_text import BlockThresholds

MEDIUM_TEXT = "The river rose in the night, and by morning it had covered the lower part of the town."
LONG_TEXT = " ".join([MEDIUM_TEXT] * 3)
BOILERPLATE_TEXT = " ".join(
    ["We use cookies so that this site is of more use to you and our partners."] * 3
)
KEYWORDS = (
    "cheap shoes, red shoes, running shoes, leather boots, winter boots, summer sandals"
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
STORY = f"<h1>Flood</h1><p>{LONG_TEXT}</p><p>Nobody was hurt.</p><p>{LONG_TEXT}</p>"
STORY_BLOCKS = ["Flood", LONG_TEXT, "Nobody was hurt.", LONG_TEXT]

LAYOUTS = {
    "semantic elements": (
        f"<header><h1>Site</h1>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><p>{BOILERPLATE_TEXT}</p><main><article>"
        f"<header><h1>Flood</h1>Monday</header><p>{LONG_TEXT}<div class='ad'>{BOILERPLATE_TEXT}</div><p>Short."
        f"<form><p>{BOILERPLATE_TEXT}</p></form><section id='comments'><article>{BOILERPLATE_TEXT}</article></section>"
        f"</article></main><aside><article>{BOILERPLATE_TEXT}</article></aside><footer>{BOILERPLATE_TEXT}</footer>",
        ["Flood", LONG_TEXT, "Short."],
    ),
    "named divs": (
        f"<body class='has-sidebar'><div class='cookieBar'>{BOILERPLATE_TEXT}</div><div class='menu-layout'>"
        f"<div class='post tag-social'>{STORY}<p>The end.</p></div><div id='sidebar'>{BOILERPLATE_TEXT}</div>"
        f"</div><div class='comment-list'><div class='content'>{BOILERPLATE_TEXT}</div></div>",
        [*STORY_BLOCKS, "The end."],
    ),
    "no hints at all": (
        f"<div>{MENU}</div><div>Sign in</div>{STORY}<div>Print</div>{MENU}"
        f"<div>{KEYWORDS}</div><div>{MEDIUM_TEXT}</div><div>&copy; {BOILERPLATE_TEXT}</div>",
        STORY_BLOCKS,
    ),
    "only a box around the headline": (
        f"<div><div>{MENU}</div><div>{BOILERPLATE_TEXT}</div><div><div><h1>Flood</h1></div><p>{LONG_TEXT}</p>"
        f"<p>The end.</p></div><div><div><b>Reader</b><p>{BOILERPLATE_TEXT}</p></div></div></div>",
        ["Flood", LONG_TEXT, "The end."],
    ),
    "medium blocks vouch for each other": (
        f"{MENU}<p>{MEDIUM_TEXT}<p>{MEDIUM_TEXT}{MENU}",
        [MEDIUM_TEXT] * 2,
    ),
    "a form around the page": (f"<form>{MENU}{STORY}</form>", STORY_BLOCKS),
    "teasers beside the story": (
        f"<article><h2>Other</h2>{MEDIUM_TEXT}</article><div id='story'>{STORY}</div>",
        STORY_BLOCKS,
    ),
    "a teaser after the story": (
        f"<div id='story'>{STORY}</div><article><h2>Other</h2>{MEDIUM_TEXT}</article>",
        STORY_BLOCKS,
    ),
    "an article in three parts": (f"<article>{STORY}</article>" * 3, STORY_BLOCKS * 3),
    "an article in very many parts": (
        f"<article>{STORY}</article>" * 3_000,
        STORY_BLOCKS * 3_000,
    ),
    "an intro and a body": (
        f"{MENU}<div class='post-intro'><h1>Flood</h1><p>{LONG_TEXT}</p></div>"
        f"<div class='post-body'><p>{LONG_TEXT}<p>{LONG_TEXT}<p>The end.</div>",
        ["Flood", LONG_TEXT, LONG_TEXT, LONG_TEXT, "The end."],
    ),
    "a body without a name": (
        f"{MENU}<div><h1>Flood</h1><p>{LONG_TEXT}</p></div><div><h2>Later</h2><p>{LONG_TEXT}</div>{MENU}",
        ["Flood", LONG_TEXT, "Later", LONG_TEXT],
    ),
    "prose outside the article": (
        f"<p>{LONG_TEXT} {LONG_TEXT}</p>{MENU}<article>{STORY}</article><p>{MEDIUM_TEXT}</p>{MENU}"
        f"<p>{LONG_TEXT}<p>{MEDIUM_TEXT}<p>{KEYWORDS}",
        [
            f"{LONG_TEXT} {LONG_TEXT}",
            *STORY_BLOCKS,
            MEDIUM_TEXT,
            LONG_TEXT,
            MEDIUM_TEXT,
        ],
    ),
    "links within an article": (
        f"<article><p>See <a href='/m'>the map</a> here.<p>{KEYWORDS}<h2>More</h2>{MENU}</article>",
        ["See the map here.", KEYWORDS],
    ),
    "references, white space and inline markup": (
        "<article><p> a&amp;b &lt;p&gt;\n\t caf&eacute;&#33;&#x1F642;&nbsp;un<b>brok</b>en<br>line"
        "<br> <br>next<!-- <p>no</p> --><script>let p = '</p>';</script><style>p{}</style> part"
        "<span hidden>no</span><p style='display: none'>no<p class='promo'>no"
        "<table><tr><td>1<td>2</table></article>",
        ["a&b <p> café!🙂 unbroken line", "next part", "1", "2"],
    ),
    "broken markup": (
        f"</div></p><article><p>{LONG_TEXT}<![x]><p>1 < 2<b><i></b><p",
        [LONG_TEXT, "1 < 2"],
    ),
    "plain text": (LONG_TEXT, [LONG_TEXT]),
    "very long and deep": ("<div>" * 5_000 + STORY * 3_000, STORY_BLOCKS * 3_000),
    "endless markup": ("<a b='" * 50_000 + "&#" + "9" * 5_000, []),
    "only furniture": (f"<nav>{MENU}</nav><footer>{BOILERPLATE_TEXT}</footer>", []),
    "empty": ("", []),
    "null": (None, []),
}


def test_extracts_main_content_from_each_layout(spark):
    pages = [(name, page, "old") for name, (page, _) in LAYOUTS.items()] * 2
    pages_df = table(
        spark, pages, "name string, html string, text string", clashing=True
    )
    results = BlockThresholds().extract(pages_df).drop("html").collect()
    assert len(results) == len(pages)
    for row in results:
        assert row.text.splitlines() == LAYOUTS[row.name][1], row.name
        assert (row.n_chars, row["a.b"]) == (len(row.text), "own")


def test_query_extracts_sample_articles(spark, sample_dir, plan_of):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = queries.html_extraction(spark, sample_dir)
    assert_same_rows(result_df, expected)
    plan = plan_of(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_input(spark):
    assert not BlockThresholds().extract(table(spark, [], "html string")).collect()
