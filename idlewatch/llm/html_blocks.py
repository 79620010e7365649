"""Split a page into text blocks using the standard library's lenient HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

PLAIN = "plain"
CONTENT = "content"
FORM = "form"
BOILERPLATE = "boilerplate"
HIDDEN = "hidden"
# ``container`` is the id of the block's enclosing container element, or null at the page root.
PAGE_SCHEMA = """declared_language string, blocks array<
    struct<text: string, n_link_chars: int, zone: string, is_heading: boolean, container: int>
>"""

# HTML elements grouped by layout role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Ignore names such as "page-with-sidebar", "tag-social" and "comments-open", which describe an
# element's contents, category or state rather than its role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without)[-_]\S*"
    r"|(?<!\S)(?:tag|category)[-_]\S*"
    r"|(?<!\S)\S+[-_](?:open|closed|enabled|disabled)(?!\S)"
)
# Meta element names that declare the page language.
_LANGUAGE_METADATA = frozenset(
    "content-language dc.language language og:locale".split()
)
_WORD_PATTERN = re.compile("[a-z]+")
# References with thousands of digits exceed Python's int conversion limit and crash the parser.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{500,};?")


def cut_page(html: str | None) -> tuple[str | None, list[tuple]]:
    """Parse a page into its declared language and non-empty blocks, matching ``PAGE_SCHEMA``.

    The language comes from the html element, falling back to the first meta element declaring one.
    """
    parser = _BlockParser()
    html = _OVERLONG_CHARREF_PATTERN.sub("\ufffd", (html or "").removeprefix("\ufeff"))
    # Treat marked sections as comments, as browsers do. A truncated trailing tag is dropped,
    # because the newline flushes all other text and the parser is never closed.
    parser.feed(html.replace("<![", "<!_[") + "\n")
    parser.end_block()
    return parser.language or parser.meta_language, parser.blocks


def _extract_meta_language(attributes: dict) -> str | None:
    names = (
        (attributes.get(key) or "").lower()
        for key in ("http-equiv", "name", "property")
    )
    return None if _LANGUAGE_METADATA.isdisjoint(names) else attributes.get("content")


def _classify_zone(tag: str, attributes: dict, parent_zone: str) -> str:
    """Classify an element's zone from its tag, attributes and ``parent_zone``."""
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if (
        parent_zone == HIDDEN
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    ):
        return HIDDEN
    if tag in ("html", "body"):
        return PLAIN
    if (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return CONTENT
    words = ()
    if attributes:
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).lower()
        words = _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    if (
        parent_zone == BOILERPLATE
        or tag in _BOILERPLATE_TAGS
        or _BOILERPLATE_WORDS.intersection(words)
    ):
        return BOILERPLATE
    if (tag == "header" or "header" in words) and parent_zone != CONTENT:
        return BOILERPLATE
    # Some sites wrap the whole page in a form, so an article inside a form is still content.
    return {"article": CONTENT, "form": FORM}.get(tag, parent_zone)


class _Element(NamedTuple):
    name: str
    zone: str
    container: int | None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.language = None
        self.meta_language = None
        self.blocks = []
        self._open = [_Element("", PLAIN, None)]
        self._numbers = count()
        self._n_open = Counter()
        self._pieces = []
        self._n_link_chars = 0
        self._zone = None
        self._after_break = False
        self._has_article_text = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag == "meta":
            self.meta_language = self.meta_language or _extract_meta_language(
                dict(attrs)
            )
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self._close(tag)
        attributes = dict(attrs)
        if tag == "html":
            self.language = (
                self.language or attributes.get("lang") or attributes.get("xml:lang")
            )
        name = "h1" if tag in _HEADINGS else tag
        parent = self._open[-1]
        zone = _classify_zone(tag, attributes, parent.zone)
        # Per the HTML standard, treat a nested article after the outer one's text as a user comment.
        if (
            tag == "article"
            and zone == CONTENT
            and self._n_open[tag]
            and self._has_article_text
        ):
            zone = BOILERPLATE
        container = next(self._numbers) if tag in _CONTAINER_TAGS else parent.container
        self._open.append(_Element(name, zone, container))
        self._n_open[name] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close("h1" if tag in _HEADINGS else tag)

    def handle_data(self, data: str) -> None:
        zone = self._open[-1].zone
        if zone == HIDDEN:
            return
        if not data.isspace():
            # Skip inline boilerplate, such as ads, without splitting the enclosing paragraph.
            if self._zone not in (None, zone):
                if zone == BOILERPLATE:
                    return
                self.end_block()
            self._zone, self._after_break = zone, False
            self._n_link_chars += (
                len(" ".join(data.split())) if self._n_open["a"] else 0
            )
        self._pieces.append(data)

    def end_block(self) -> None:
        """Flush any buffered text as a block and reset the buffer."""
        if self._zone and (text := " ".join("".join(self._pieces).split())):
            is_heading = self._n_open["h1"] > 0
            container = self._open[-1].container
            self.blocks.append(
                (text, self._n_link_chars, self._zone, is_heading, container)
            )
            self._has_article_text |= self._zone == CONTENT and not is_heading
        self._pieces, self._n_link_chars, self._zone = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop().name
            self._n_open[closed_tag] -= 1
