"""Split an HTML page into text blocks annotated with link length, heading flag and page zone."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

BLOCKS_TYPE = (
    "array<struct<text: string, link_chars: int, is_heading: boolean, zone: string>>"
)
# Zones inferred from markup: inside the article, separate from it, boilerplate, or unmarked.
ARTICLE = "article"
APART = "apart"
FURNITURE = "furniture"
UNMARKED = "unmarked"

# HTML element categories.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rt
    ruby s samp small source span strike strong sub sup time tt u var wbr
    """.split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = dict(
    dd="dd dt", dt="dd dt", li="li", td="td th", th="td th", tr="td th tr"
)

# Keywords in class, id, role and itemprop attributes that indicate boilerplate or article content.
_COMMENT_WORDS = frozenset(
    "comment comments discussion replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS.union("""
    ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr
    header legal login masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo recommended related search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget
    """.split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as tag-social or has-sidebar describe the topic or the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(category|has|no|tag|with)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Matches comments, raw text elements, tags and declarations, any of which may be truncated.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>])[^>]*+(?:\Z|(?<!/)>.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<ends>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


def page_blocks(html: str) -> list[tuple[str, int, bool, str]]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    page, offset = _Page(), 0
    for token in _MARKUP.finditer(html):
        page.add_text(html[offset : token.start()])
        offset = token.end()
        if token["ends"]:
            page.end(token["tag"].lower())
        elif token["tag"]:
            page.start(token["tag"].lower(), token["rest"])
    page.add_text(html[offset:])
    page.close()
    return [(*block, zone) for block, zone in zip(page.blocks, _classify_zones(page))]


@dataclass
class _Element:
    tag: str
    words: frozenset[str]
    is_unseen: bool
    is_link: bool
    start: int
    end: int = 0


class _Page:
    """Collects text blocks and the block range spanned by each non-empty element."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, int, bool]] = []
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = self._unseen = self._headings = 0
        self._after_break = False

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
            return
        if tag == "a":
            self.end("a")
        if tag == "br":
            self._end_block()
        elif tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end("p")
            while (
                self._open
                and self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split()
            ):
                self._close_innermost()
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._open.append(_parse_element(tag, attributes, len(self.blocks)))
            self._count(self._open[-1], 1)

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS and not self._unseen:
            self._end_block()
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                continue

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._unseen:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._links:
                self._link_chars += len(" ".join(text.split()))

    def close(self) -> None:
        self._end_block()
        while self._open:
            self._close_innermost()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append((text, self._link_chars, self._headings > 0))
        self._parts, self._link_chars = [], 0

    def _close_innermost(self) -> _Element:
        if self._open[-1].tag not in _INLINE_TAGS and not self._unseen:
            self._end_block()
        element = self._open.pop()
        self._count(element, -1)
        element.end = len(self.blocks)
        if element.end > element.start:
            self.elements.append(element)
        return element

    def _count(self, element: _Element, delta: int) -> None:
        self._open_tags[element.tag] += delta
        self._links += delta * element.is_link
        self._unseen += delta * element.is_unseen
        self._headings += delta * (element.tag in _HEADINGS)


def _parse_element(tag: str, attributes: str, start: int) -> _Element:
    if not attributes:
        return _Element(tag, frozenset(), tag in _HIDDEN_TAGS, False, start)
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    words = frozenset(
        map(str.lower, _ATTRIBUTE_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names)))
    )
    hidden_by_attr = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_hidden = tag in _HIDDEN_TAGS or (hidden_by_attr and tag not in ("html", "body"))
    return _Element(tag, words, is_hidden, tag == "a" and "href" in attrs, start)


def _classify_zones(page: _Page) -> list[str]:
    """Return each block's zone. Only tags and attributes mark boilerplate, even within an article."""
    n_blocks = len(page.blocks)
    elements = [
        element for element in page.elements if element.tag not in ("html", "body")
    ]
    is_aside = _coverage_mask(
        [el for el in elements if el.tag in _BOILERPLATE_TAGS - {"header"}], n_blocks
    )
    headlines = [el for el in elements if el.tag == "h1" and not is_aside[el.start]]
    landmarks = [el for el in elements if el.tag in ("main", "article")][
        -1:
    ] + headlines
    has_landmark = _make_containment_check(landmarks, n_blocks)
    has_main_or_headline = _make_containment_check(
        [el for el in landmarks if el.tag != "article"], n_blocks
    )
    cum_chars = [
        0,
        *accumulate(len(text) - link_chars for text, link_chars, _ in page.blocks),
    ]

    def is_boilerplate(el: _Element) -> bool:
        if el.tag != "form" and not el.words & _BOILERPLATE_WORDS:
            return el.tag in _BOILERPLATE_TAGS
        # A form, or an element with a class like sidebar-layout, may just wrap the article.
        has_content = (
            has_main_or_headline if el.words & _COMMENT_WORDS else has_landmark
        )
        is_wrapper = (
            has_content(el)
            and 2 * (cum_chars[el.end] - cum_chars[el.start]) > cum_chars[-1]
        )
        return el.tag in _BOILERPLATE_TAGS or not is_wrapper

    boilerplate_mask = _coverage_mask(list(filter(is_boilerplate, elements)), n_blocks)
    articles = _find_articles(elements, headlines, page.blocks, boilerplate_mask)
    if not articles:
        return [
            FURNITURE if in_boilerplate else UNMARKED
            for in_boilerplate in boilerplate_mask
        ]
    # The article's own header is boilerplate, except for its headline.
    flags = zip(
        _coverage_mask(articles, n_blocks),
        boilerplate_mask,
        _coverage_mask(headlines, n_blocks),
    )
    zones, follows_article = [], False
    for (in_article, in_boilerplate, in_headline), (_, _, is_heading) in zip(
        flags, page.blocks
    ):
        if in_article and (in_headline or not in_boilerplate):
            zones.append(ARTICLE)
            follows_article = True
        elif in_boilerplate:
            zones.append(FURNITURE)
        else:
            zones.append(UNMARKED if follows_article else APART)
            follows_article &= is_heading
    return zones


def _find_articles(
    elements: list[_Element],
    headlines: list[_Element],
    blocks: list,
    boilerplate_mask: list[bool],
) -> list[_Element]:
    """Return the elements most likely to contain the article, if any.

    Elements containing a headline take priority, which excludes teasers. The weakest signal is a
    container that starts with a headline and has over a quarter of the page's prose but no menu.
    """
    menu_mask = [2 * link_chars > len(text) for text, link_chars, _ in blocks]
    prose_lengths = (
        0 if in_boilerplate or is_menu or is_heading else len(text)
        for (text, _, is_heading), in_boilerplate, is_menu in zip(
            blocks, boilerplate_mask, menu_mask
        )
    )
    cum_prose = [0, *accumulate(prose_lengths)]
    cum_menus = [0, *accumulate(menu_mask)]
    with_prose = [el for el in elements if cum_prose[el.end] > cum_prose[el.start]]
    large = [
        el
        for el in with_prose
        if 4 * (cum_prose[el.end] - cum_prose[el.start]) > cum_prose[-1]
    ]
    sections = [el for el in large if el.end - el.start < len(blocks)]
    articles = [el for el in with_prose if el.tag == "article"]
    keyword_matches = [el for el in sections if el.words & _ARTICLE_WORDS]
    main_elements = [el for el in with_prose if el.tag == "main"]
    starts = {
        headline.start for headline in headlines if not boilerplate_mask[headline.start]
    }
    containers = [
        el
        for el in sections
        if el.start in starts and cum_menus[el.end] == cum_menus[el.start]
    ]
    has_headline = _make_containment_check(headlines, len(blocks))
    for candidates in (articles, keyword_matches, containers, main_elements):
        if with_headline := list(filter(has_headline, candidates)):
            # A section such as post-body is part of the article even if another has the headline.
            return keyword_matches if candidates is keyword_matches else with_headline
    return articles or main_elements or keyword_matches


def _make_containment_check(
    targets: list[_Element], n_blocks: int
) -> Callable[[_Element], bool]:
    """Build an O(1) predicate for whether an element contains all blocks of any one target."""
    ends = [n_blocks + 1] * n_blocks
    for element in targets:
        ends[element.start] = min(ends[element.start], element.end)
    earliest_end = list(accumulate(reversed(ends), min))[::-1]
    return lambda element: earliest_end[element.start] <= element.end


def _coverage_mask(elements: list[_Element], n_blocks: int) -> list[bool]:
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:n_blocks])]
