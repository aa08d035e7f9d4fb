"""Parse an HTML page into a tree of block-level elements and flag boilerplate from its markup."""

from __future__ import annotations

import html
import itertools
import json
import re
import zlib
from collections import defaultdict
from typing import NamedTuple

import xxhash

# Block-level tags by category. All other tags are inline and do not split a text block.
CONTAINER_TAGS = frozenset("article center div main section td tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select".split())
_OTHER_BLOCK_TAGS = """address blockquote caption dd details dt fieldset figcaption figure form header
hgroup hr legend li p pre summary tbody tfoot th thead"""
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _LIST_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)

TEXT_TAG = "#text"
"""Tag of the synthetic node that holds a container's direct text."""

MIN_PARAGRAPH_CHARS = 80
"""Minimum non-link characters for a block to be a paragraph, not a date, byline or button."""

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate, user comments or article content,
# followed by the prefixes and suffixes of names that only describe a state or a topic.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sharing sidebar signup social
    sponsor sponsored subscribe""".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments replies".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
_STATE_SUFFIXES = (
    "-allowed",
    "-closed",
    "-disabled",
    "-enabled",
    "-off",
    "-on",
    "-open",
)
_BOILERPLATE_HEADING = re.compile(
    r"(?P<comments>(?:[0-9]+ )?(?:readers?'? )?(?:comments?|replies)[ ():0-9]*)"
    r"|advertisement|sponsored|related (?:articles|posts|stories)|you (?:may|might) also like",
    re.I,
)

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe"
    r"|(?:audio|canvas|svg|video)(?![^<>]*/>))(?=[\s/>])[^>]*>?"
    r"(.*?)(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?"""
    r"|[!?/][^>]*>?)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(
    r"\b[A-Z]+\b|(?<![0-9])(?:[A-Z]|(?<![a-z]))[a-z]++(?![0-9]+[a-z])"
)
# Used to truncate long numeric character references, since int() rejects thousands of digits.
# A valid code point has fewer than eight digits, excluding leading zeros.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_MENU_LINK_RATIO = 0.7
_WRAPPER_PROSE_RATIO = 0.2


class Node(NamedTuple):
    """A container, or a merged group of sibling paragraphs, lists or items with the same label.

    Nodes are stored in document order.

    Attributes:
        parent: Index of the parent node; -1 for the root.
        stop: Exclusive end index of the node's subtree.
        tag: The element's tag.
        name: The element's first class, id or role, with digits removed.
        is_suspect: Whether a keyword in those attributes suggests boilerplate.
        has_headline: Whether the subtree contains the page's headline.
        caption: Hash of the container's leading heading, or 0.
    """

    parent: int
    stop: int
    tag: str
    name: str
    is_suspect: bool
    has_headline: bool
    caption: int


class TextBlock(NamedTuple):
    """A text block's node and container indices, hash, and total and non-link character counts."""

    node: int
    box: int
    digest: int
    n_chars: int
    n_prose: int
    in_menu: bool


def deserialize_tree(tree: str) -> list[Node]:
    """Deserialize the JSON ``tree`` returned by ``ParsedPage.outline`` into nodes."""
    return list(map(Node._make, json.loads(tree)))


class _Element:
    """A block-level element that spans the page's text blocks in the range ``[first, stop)``.

    An element with ``follows_headline`` set is at the start of the article, too early for a comment
    section. Unless its name starts with a comment keyword, it is only flagged as suspect, and the
    final decision is left to the wrapper.
    """

    def __init__(
        self,
        tag: str,
        attributes: str,
        parent: _Element | None,
        first: int,
        follows_headline: bool,
    ) -> None:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        self.end_tag = tag
        if tag in ("div", "section") and attrs.get("role") in ("article", "main"):
            tag = attrs["role"]
        elif tag == "footer" and parent.tag in ("blockquote", "figure"):
            tag = "figcaption"
        self.tag = tag
        self.parent = parent
        self.first = first
        self.stop = first
        self.children: list[_Element] = []
        self.next: _Element | None = None
        self.text = self.name = ""
        self.anchor: list[str] = []
        self.article = (parent and parent.article) or (
            self if tag == "article" else None
        )
        self.in_main = tag in ("article", "main") or bool(parent and parent.in_main)
        self.in_header = tag == "header" or bool(parent and parent.in_header)
        self.is_dropped = tag in _BOILERPLATE_TAGS
        self.is_suspect = tag == "form"
        self.in_suspect = self.in_menu = False

        words = []
        if attrs:
            names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role")
            ).split()
            names = [name for name in names if not name.startswith(_MODIFIER_PREFIXES)]
            names[1:] = [
                name for name in names[1:] if not name.endswith(_STATE_SUFFIXES)
            ]
            words = _split_name_words(" ".join(names))
            self.name = re.sub("[0-9]", "", names[0]) if names else ""
            if self.in_main and len(words) > 1 and names == [attrs.get("id")]:
                self.anchor = words
            style = attrs.get("style", "").replace(" ", "").lower()
            self.is_dropped |= "hidden" in attrs or "display:none" in style
            self.is_suspect |= not _BOILERPLATE_WORDS.isdisjoint(words)
        is_page_level = not self.in_main and _ARTICLE_WORDS.isdisjoint(words)
        self.is_suspect |= "header" in words and is_page_level
        # Per the HTML standard, a nested <article> is a comment on the outer article.
        is_comment = not _COMMENT_WORDS.isdisjoint(words) or (
            tag == "article" and self.article is not self
        )
        if is_comment and follows_headline and _COMMENT_WORDS.isdisjoint(words[:1]):
            is_comment, self.is_suspect = False, True
        self.seems_dropped = is_comment or (tag == "header" and is_page_level)


class _Text(NamedTuple):
    text: str
    number: int
    n_prose: int
    element: _Element


class ParsedPage:
    """A leniently parsed HTML page.

    Accepts any input: missing end tags are implied and unmatched ones are ignored. There is no
    limit on nesting depth.
    """

    def __init__(self, source: str) -> None:
        self.root = _Element("body", "", None, 0, False)
        self.title = ""
        self._texts: list[_Text] = []
        self._elements = [self.root]
        self._open = [self.root]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._runs: list[str] = []
        self._link_chars = self._link_depth = 0
        self._at_headline = False

        source = _LONG_CHAR_REFERENCE.sub(r"&#\1", source.removeprefix("﻿"))
        position, after_break = 0, False
        for markup in _MARKUP.finditer(source):
            if text_run := source[position : markup.start()]:
                self._add_run(text_run)
                after_break &= text_run.isspace()
            position = markup.end()
            raw_tag, raw_text, is_end, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                (
                    self._end_element(tag)
                    if is_end
                    else self._start_element(tag, attributes)
                )
            elif tag == "a":
                is_link = not is_end and "href" in attributes.lower()
                self._link_depth = len(self._open) if is_link else 0
            elif tag == "br":
                # A single <br> counts as whitespace; two in a row end the paragraph.
                self._end_block() if after_break else self._runs.append(" ")
                after_break = True
            elif raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(html.unescape(raw_text).split())
        self._add_run(source[position:])
        self._end_block()
        self._close_from(0)

    def outline(self) -> dict:
        """Return the page's text and structure, excluding boilerplate identified by its markup.

        * ``texts`` and ``blocks``: the content and metadata of each text block.
        * ``headline``: the index of the article's headline block, if any.
        * ``tree``, ``shape`` and ``names``: the nodes as JSON, its hash, and the element names.
        * ``story``: a content hash shared by duplicates that differ only in dates, ads, etc.
        """
        self._judge_elements()
        texts = [text for text in self._texts if not text.element.is_dropped]
        content = [
            text
            for text in texts
            if not (text.element.in_suspect or text.element.in_menu)
        ]
        headline = self._headline(content)
        nodes, positions = self._fold(headline)
        tree = json.dumps(nodes, separators=(",", ":"))
        return {
            "texts": [text.text for text in texts],
            "blocks": [
                (
                    *positions[element],
                    _hash_text(text),
                    len(text),
                    n_prose,
                    element.in_menu,
                )
                for text, _, n_prose, element in texts
            ],
            "headline": headline and texts.index(headline),
            "tree": tree,
            "shape": _hash_text(tree),
            "names": sorted({element.name for element in positions} - {""}),
            "story": self._story(content or texts, headline),
        }

    def _judge_elements(self) -> None:
        """Flag elements as dropped, suspect or menus (link-dense lists and containers)."""
        prose_prefix_sums = [
            0,
            *itertools.accumulate(text.n_prose for text in self._texts),
        ]
        texts_by_element = defaultdict(list)
        for text in self._texts:
            texts_by_element[text.element].append(text)
            if text.element.tag in HEADING_TAGS:
                _drop_boilerplate_section(text.element)

        # (total chars, non-link chars, has main content) per subtree, omitting flagged elements.
        subtree_stats: dict[_Element, tuple[int, int, bool]] = {}
        for element in reversed(self._elements):
            chars = prose = 0
            has_main = element.tag == "main" or self._names_page(element)
            for text in texts_by_element.get(element, ()):
                chars = chars + len(text.text)
                prose = prose + text.n_prose
            for child in element.children:
                child_chars, child_prose, child_has_main = subtree_stats.pop(child)
                chars = chars + child_chars
                prose = prose + child_prose
                has_main |= child_has_main

            is_menu = chars - prose > _MENU_LINK_RATIO * chars and not has_main
            element.in_menu = is_menu and (
                element.tag in _LIST_TAGS or element.tag in CONTAINER_TAGS
            )
            if element.anchor and self._is_anchored_part(element, prose):
                element.is_suspect = element.seems_dropped = False
            element.seems_dropped |= bool(
                _BOILERPLATE_HEADING.fullmatch(self._caption(element))
            )
            if chars and has_main and (element.is_suspect or element.seems_dropped):
                # Avoid false positives: a form or "sidebar-layout" container may wrap the whole
                # page, and a header may belong to the article.
                total_prose = (
                    prose_prefix_sums[element.stop] - prose_prefix_sums[element.first]
                )
                is_wrapper = total_prose >= _WRAPPER_PROSE_RATIO * prose_prefix_sums[-1]
                matches_title = self._opens_title(self._texts[element.first].text)
                if is_wrapper or (matches_title and element.parent is not self.root):
                    element.is_suspect = element.seems_dropped = False
                elif element.tag == "header":
                    # Telling a site header from an article header requires other pages.
                    element.is_suspect, element.seems_dropped = True, False
            element.is_dropped |= element.seems_dropped
            is_excluded = element.is_dropped or element.is_suspect or element.in_menu
            subtree_stats[element] = (
                (0, 0, False) if is_excluded else (chars, prose, has_main)
            )

        for element in self._elements[1:]:
            element.is_dropped |= element.parent.is_dropped
            element.in_suspect = element.is_suspect or element.parent.in_suspect
            element.in_menu |= element.parent.in_menu and not element.is_suspect

    def _fold(
        self, headline: _Text | None
    ) -> tuple[list[list], dict[_Element, tuple[int, int]]]:
        """Return each ``Node``'s fields and the (node, container) indices of each element's text.

        Sibling paragraphs and items with the same label are merged into one node, so alignment
        cost does not grow with article length. Containers are never merged, because detecting
        whether they repeat requires other pages.
        """
        headline_path, element = set(), headline and headline.element
        while element:
            headline_path.add(element)
            element = element.parent

        nodes = []
        positions = {}
        stack = [(-1, 0, [self.root])]
        while stack:
            parent, container, elements = stack.pop()
            first, index = elements[0], len(nodes)
            has_headline = not headline_path.isdisjoint(elements)
            caption = 0 if has_headline else zlib.crc32(self._caption(first).encode())
            flags = int(first.is_suspect), int(has_headline)
            nodes.append([parent, index + 1, first.tag, first.name, *flags, caption])
            container = index if first.tag in CONTAINER_TAGS else container
            if container == index and first.text:
                nodes.append([index, index + 2, TEXT_TAG, "", 0, 0, 0])
            positions.update(dict.fromkeys(elements, (len(nodes) - 1, container)))

            groups = defaultdict(list)
            for child in (child for element in elements for child in element.children):
                if not child.is_dropped:
                    label = child.tag, child.name, child.is_suspect
                    groups[child if child.tag in CONTAINER_TAGS else label].append(
                        child
                    )
            stack += [
                (index, container, members) for members in reversed(groups.values())
            ]
        for parent, stop, *_ in reversed(nodes[1:]):
            nodes[parent][1] = max(nodes[parent][1], stop)
        return nodes, positions

    def _story(self, texts: list[_Text], headline: _Text | None) -> int:
        """Hash the headline, its associated paragraphs and the longest paragraph."""
        paragraphs = [
            text for text in texts if text.n_prose >= MIN_PARAGRAPH_CHARS
        ] or texts
        body = [text for text in paragraphs if text.element.article]
        if headline and not body:
            container, following = headline.element, [
                p for p in paragraphs if p.number > headline.number
            ]
            while following and container.stop <= following[0].number:
                container = container.parent
            body = [text for text in following if text.number < container.stop]
            body.append(max(paragraphs, key=lambda text: text.n_prose))
        return _hash_text(
            "\n".join(text.text for text in [headline, *(body or paragraphs)] if text)
        )

    def _opens_title(self, text: str) -> bool:
        return bool(text) and self.title.startswith(text)

    def _names_page(self, element: _Element) -> bool:
        return element.tag == "h1" or (
            element.tag in HEADING_TAGS and self._opens_title(element.text)
        )

    def _is_anchored_part(self, element: _Element, n_prose: int) -> bool:
        """Return whether the id is just a heading or section anchor, such as "related-work"."""
        if element.tag in HEADING_TAGS:
            return not _BOILERPLATE_HEADING.fullmatch(element.text)
        return (
            n_prose >= MIN_PARAGRAPH_CHARS
            and _split_name_words(self._caption(element)) == element.anchor
        )

    def _caption(self, container: _Element) -> str:
        """Return the container's leading heading, or an empty string if it has none."""
        if container.tag not in ("div", "section") or container.first == container.stop:
            return ""
        text, _, _, heading = self._texts[container.first]
        return (
            text if heading.tag in HEADING_TAGS and heading.parent is container else ""
        )

    def _headline(self, texts: list[_Text]) -> _Text | None:
        """Return the best candidate for the article's headline, if any."""
        candidates = []
        for text, index, _, element in texts:
            title_match_len = (
                len(text) if element.tag in HEADING_TAGS and text in self.title else 0
            )
            if title_match_len or element.tag == "h1":
                candidates.append((not element.in_main, -title_match_len, index))
        return self._texts[min(candidates)[-1]] if candidates else None

    def _add_run(self, text_run: str) -> None:
        self._runs.append(html.unescape(text_run))
        if self._link_depth and self._open[-1].tag != "h1":
            self._link_chars += len(" ".join(self._runs[-1].split()))

    def _end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            element = self._open[-1]
            element.text = element.text or text
            n_prose = max(len(text) - self._link_chars, 0)
            self._texts.append(_Text(text, len(self._texts), n_prose, element))
            is_subtitle = self._at_headline and (
                element.tag in HEADING_TAGS or element.in_header
            )
            self._at_headline = is_subtitle or self._names_page(element)
        self._runs, self._link_chars = [], 0

    def _start_element(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self._open[-1].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_from(len(self._open) - 1)
        if tag != "hr":
            parent = self._open[-1]
            element = _Element(
                tag, attributes, parent, len(self._texts), self._at_headline
            )
            if parent.children:
                parent.children[-1].next = element
            parent.children.append(element)
            self._open.append(element)
            self._elements.append(element)
            self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].end_tag == tag:
                self._close_from(depth)
                break

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.stop = len(self._texts)
            self._open_tags[element.end_tag] -= 1
        if self._link_depth > depth:
            self._link_depth = 0


def _drop_boilerplate_section(heading: _Element) -> None:
    """Drop a heading such as "Related posts" and the lists or comment containers right after it.

    The heading is also dropped if it trails the other text in its parent. Paragraphs are never
    dropped, because an article may have a legitimate section about comments.
    """
    if match := _BOILERPLATE_HEADING.fullmatch(heading.text):
        tags_to_drop = _LIST_TAGS | CONTAINER_TAGS if match["comments"] else _LIST_TAGS
        sibling = heading.next
        heading.is_dropped |= (
            heading.parent.first < heading.first == heading.parent.stop - 1
        )
        while sibling and sibling.tag in tags_to_drop:
            heading.is_dropped = sibling.seems_dropped = True
            sibling = sibling.next


def _split_name_words(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(names)]


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
