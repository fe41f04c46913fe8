"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

import re
from html import unescape

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Layout containers, as opposed to flow content such as paragraphs, lists and tables.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
FLOW_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
BLOCK_TAGS = CONTAINER_TAGS | FLOW_TAGS

# Void and document-level tags, followed by inline controls and media whose text is not content.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas datalist label map object select svg video".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer discussion disqus feedback foot footer
    gdpr header legal login masthead menu menubar modal nav navbar navigation newsletter notice
    pager pagination popup recommended related replies reply respond search share sharing sidebar
    signup social subscribe teasers toolbar topbar widget""".split()
)
# Classes with one of these prefixes describe an element's state or topic rather than its role.
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())

# Matches a raw text element (e.g. script), a tag with its attributes, a comment or a declaration.
MARKUP_PATTERN = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
    |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |!--.*?(?:-->|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
NUMERIC_SUFFIX_PATTERN = re.compile(r"(?<=[-_])\d+\b")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


def hash_text(text: str, seed: int = 0) -> int:
    """Hash ``text`` to a value that fits in Spark's signed 64-bit integer type."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class Element:
    """A block-level HTML element.

    ``style`` is a signature of the tag, class, id and role. ``node`` is a hash of the signatures on
    the path from the root, so it matches corresponding elements on other pages of the same site.
    The character counts and ``has_`` flags cover the whole subtree. ``furniture`` flags
    boilerplate.
    """

    chars = link_chars = 0
    has_title = has_main = in_article = furniture = False

    def __init__(self, tag: str, style: str, parent: "Element | None", node: int):
        self.tag = tag
        self.style = style
        self.parent = parent
        self.node = node


class Page:
    """A parsed HTML page.

    ``elements`` lists the block elements in document order, starting with the root. ``blocks``
    holds (element, text, link text length) tuples.

    Character references are decoded and whitespace, including a single line break, is collapsed to
    one space; two consecutive line breaks end a block. Text in scripts, styles, controls and hidden
    elements is dropped.
    """

    def __init__(self, html: str):
        root = Element("body", "", None, 0)
        self.elements, self.blocks = [root], []
        # Stack of open tags, as (tag name, block element, is hidden, is inside a link).
        self._open = [("", root, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._twins: dict[tuple[Element, str], int] = {}
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False

        parts = MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag and tag[0] == "/":
                self._end(tag[1:].lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        self._sum_up()

    def _text(self, text: str) -> None:
        _, _, in_hidden, in_link = self._open[-1]
        if in_hidden:
            return
        if "&" in text:
            text = unescape(
                OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if in_link:
            self._link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in IGNORED_TAGS:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            return self._end_block()
        if tag == "br":
            self._after_break = True
            return self._text(" ")
        names, keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", set(), False)
        )

        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in tags_to_close:
                self._close(open_tag)
            _, parent, in_hidden, in_link = self._open[-1]
            element = self._add_element(tag, f"{tag} {names}", keywords, parent)
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            _, element, in_hidden, in_link = self._open[-1]
            # In flow content, a keyword such as "comment" more likely marks real content.
            boilerplate_markers = (
                keywords if element.tag in CONTAINER_TAGS else keywords & ADVERT_WORDS
            )
            is_hidden = is_hidden or tag in CONTROL_TAGS or bool(boilerplate_markers)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            (tag, element, in_hidden or is_hidden, in_link or _is_link(tag, attributes))
        )

    def _add_element(
        self, tag: str, style: str, keywords: set[str], parent: Element
    ) -> Element:
        # Sibling containers with the same signature are disambiguated by index; flow elements such
        # as paragraphs share a node hash.
        sibling_index = 0
        if tag in CONTAINER_TAGS:
            sibling_index = self._twins[parent, style] = (
                self._twins.get((parent, style), 0) + 1
            )
        element = Element(
            tag, style, parent, hash_text(style, parent.node + sibling_index)
        )
        element.in_article = parent.in_article or tag in ("article", "main")
        if keywords or tag in BOILERPLATE_TAGS:
            boilerplate_markers = keywords | ({tag} & BOILERPLATE_TAGS)
            element.furniture = bool(
                boilerplate_markers - {"header"}
                if parent.in_article
                else boilerplate_markers
            )
        self.elements.append(element)
        return element

    def _end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in BLOCK_TAGS:
            self._end_block()
        # A misnested inline end tag must not close blocks opened after its start tag.
        if depths and (
            tag in BLOCK_TAGS or self._open[depths[-1]][1] is self._open[-1][1]
        ):
            self._close(tag)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _sum_up(self) -> None:
        for element, text, link_chars in self.blocks:
            element.chars += len(text)
            element.link_chars += link_chars
        total_chars = sum(len(text) for _, text, _ in self.blocks)

        for element in self.elements[:0:-1]:
            tag, parent = element.tag, element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            if element.has_title or tag == "h1":
                element.has_title = parent.has_title = True
            if element.has_main or tag == "main":
                element.has_main = parent.has_main = True

            # A wrapper around the main content is not boilerplate just because of its class or
            # because it is a form.
            if (
                element.has_main
                or element.has_title
                and 2 * element.chars > total_chars
            ):
                element.furniture &= tag in BOILERPLATE_TAGS and tag != "form"
            elif (
                tag in CONTAINER_TAGS or tag in ("ul", "ol")
            ) and not element.has_title:
                element.furniture |= 4 * element.link_chars > 3 * element.chars

        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture


def _is_link(tag: str, attributes: str) -> bool:
    return tag == "a" and "href" in attributes.lower()


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return the normalized class, id and role names, their boilerplate words and a hidden flag."""
    attrs = {
        name.lower(): a or b or c
        for name, a, b, c in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    keywords = set()
    for name in names:
        words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in MODIFIER_WORDS and "with" not in words:
            exempt_words = {"header"} if ARTICLE_WORDS.intersection(words) else set()
            keywords |= BOILERPLATE_WORDS.intersection(words) - exempt_words
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "style" in attrs
        and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    return (
        NUMERIC_SUFFIX_PATTERN.sub("", " ".join(sorted(names))) if names else "",
        keywords,
        is_hidden,
    )
