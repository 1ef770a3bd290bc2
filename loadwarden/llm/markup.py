"""Parse possibly malformed HTML into blocks of visible text within nested regions."""

import html
import re
import zlib
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

# Bit flags derived from a text block's markup; a block can have several. FURNITURE marks boilerplate.
# WRITTEN marks content elements: paragraphs, headings, lists and tables without a class.
FURNITURE, LINKS, HEADLINE, WRITTEN = 1, 2, 4, 8
# Region kinds derived from markup.
PLAIN, MAIN, ARTICLE = 0, 1, 2

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center div main section td".split()
)
_LIST_AND_TABLE_TAGS = frozenset(
    "caption dd dl dt li ol table tbody tfoot th thead tr ul".split()
)
_OTHER_BLOCK_TAGS = frozenset(
    "address details figcaption figure hgroup hr summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | _LIST_AND_TABLE_TAGS | _OTHER_BLOCK_TAGS
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names, ids and roles that identify the boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}


class Block(NamedTuple):
    """A block's bit flags (``marks``), a hash of the tags and classes on its DOM ``path``, and innermost ``region``."""

    marks: int
    path: int
    region: int


class Region(NamedTuple):
    """An element spanning blocks ``first`` to ``end`` (exclusive). Stored in post-order, with the whole page last."""

    first: int
    end: int
    kind: int
    path: int
    parent: int


class Page(NamedTuple):
    """The visible text of a page, split into blocks."""

    texts: list[str]
    blocks: list[Block]
    regions: list[Region]


class _Element(NamedTuple):
    name: str
    style: int
    kind: int
    is_furniture: bool
    is_unseen: bool


def _parse_element(tag: str, attribute_text: str) -> _Element:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    classes = attributes.get("class", "")
    role = attributes.get("role", "")
    words = map(
        str.lower,
        _NAME_WORD_PATTERN.findall(f"{classes} {attributes.get('id', '')} {role}"),
    )
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    kind = MAIN if "main" in (tag, role) else ARTICLE if is_article else PLAIN
    has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        words
    ) and tag not in ("html", "body", "main", "h1")
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return _Element(
        tag,
        zlib.crc32(f"{tag} {classes}".encode(errors="replace")) >> 1,
        kind,
        is_furniture=tag in _BOILERPLATE_TAGS or has_boilerplate_keyword,
        is_unseen=tag in _HIDDEN_TAGS
        or is_hidden
        or (has_boilerplate_keyword and tag not in _BLOCK_TAGS),
    )


_DEFAULT_ELEMENTS = {
    name: _parse_element(name, "")
    for name in _BLOCK_TAGS | {"a", "b", "em", "i", "span", "strong"}
}
_CONTENT_STYLES = frozenset(
    _DEFAULT_ELEMENTS[name].style
    for name in _PROSE_TAGS | _LIST_AND_TABLE_TAGS | _OTHER_BLOCK_TAGS
)


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, which still exceeds the max code point.
        return html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))


def parse_page(source: str) -> Page:
    """Split a page at block elements and line breaks, decoding character references and collapsing whitespace."""
    parser, position, title = _PageParser(), 0, ""
    while match := _MARKUP_PATTERN.search(source, position):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        (is_end_tag, tag, attributes), position = match.groups(), match.end()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(source, position)
            if tag == "title" and not title:
                title = " ".join(
                    _unescape_html(source[position : end_match.start()]).split()
                )
            position = end_match.end()
        else:
            parser.open(tag, attributes)
    parser.add_text(source[position:])
    return parser.finish(title)


class _PageParser:
    """Tracks the stack of open elements, tolerating missing or unmatched end tags."""

    def __init__(self):
        self._texts = []
        self._marks = []
        self._paths = []
        self._regions = []
        self._furniture = []
        self._open = []
        self._open_blocks = [(_DEFAULT_ELEMENTS["body"], 0)]
        self._open_names = Counter()
        self._parts, self._linked, self._unseen = [], 0, 0

    def add_text(self, text: str) -> None:
        if not self._unseen:
            self._parts.append(_unescape_html(text))
            if self._open_names["a"]:
                self._linked += len(" ".join(self._parts[-1].split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            while (
                inner_tag := self._open_blocks[-1][0].name
            ) == "p" or inner_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(inner_tag)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = (not attributes and _DEFAULT_ELEMENTS.get(tag)) or _parse_element(
            tag, attributes
        )
        self._open.append((element, len(self._texts)))
        self._open_names[tag] += 1
        self._unseen += element.is_unseen
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(
                (
                    element,
                    (self._open_blocks[-1][1] * 48_271 + element.style) % (2**31 - 1),
                )
            )

    def close(self, tag: str) -> None:
        while self._open_names[tag] and self._close_innermost() != tag:
            pass

    def finish(self, title: str) -> Page:
        while self._open:
            self._close_innermost()
        self._end_block()
        self._regions.append((0, len(self._texts), PLAIN, 0))
        self._mark_furniture()
        self._mark_title(title)

        block_regions = [0] * len(self._texts)
        parents = [-1] * len(self._regions)
        stack = []
        for region_idx, (first, end, *_) in enumerate(self._regions):
            while stack and self._regions[stack[-1]][0] >= first:
                child = stack.pop()
                parents[child], (child_first, child_end, *_) = (
                    region_idx,
                    self._regions[child],
                )
                block_regions[child_end:end], end = [region_idx] * (
                    end - child_end
                ), child_first
            block_regions[first:end] = [region_idx] * (end - first)
            stack.append(region_idx)
        regions = [
            Region(*region, parent) for region, parent in zip(self._regions, parents)
        ]
        return Page(
            self._texts,
            list(map(Block, self._marks, self._paths, block_regions)),
            regions,
        )

    def _close_innermost(self) -> str:
        element, first = self._open.pop()
        self._open_names[element.name] -= 1
        self._unseen -= element.is_unseen
        if element.name in _BLOCK_TAGS:
            self._end_block()
            (_, path), end = self._open_blocks.pop(), len(self._texts)
            if element.is_furniture and end > first:
                self._furniture.append(
                    (
                        first,
                        end,
                        any(self._open_names[tag] for tag in ("article", "main")),
                    )
                )
            # A plain container with a single block is effectively a paragraph, so it does not get a region.
            if element.name in _CONTAINER_TAGS and end - first >= (
                1 if element.kind else 2
            ):
                self._regions.append((first, end, element.kind, path))
        return element.name

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element, path = self._open_blocks[-1]
                is_link_dense = self._linked > len(text) * (
                    0.8 if element.name in _PROSE_TAGS else 0.5
                )
                self._texts.append(text)
                content_flag = WRITTEN if element.style in _CONTENT_STYLES else 0
                self._marks.append(
                    HEADLINE
                    if element.name == "h1"
                    else LINKS if is_link_dense else content_flag
                )
                self._paths.append(path)
            self._parts, self._linked = [], 0

    def _mark_title(self, title: str) -> None:
        """Flag the first block that matches most of the page title as a headline, regardless of its tag."""
        title_matches = (
            i
            for i, text in enumerate(self._texts)
            if 2 * len(text) > len(title) and text in title
        )
        candidates = [
            i for i in title_matches if not self._marks[i] & (FURNITURE | LINKS)
        ]
        if candidates and not any(self._marks[i] == HEADLINE for i in candidates):
            self._marks[candidates[0]] = HEADLINE

    def _mark_furniture(self) -> None:
        """Flag blocks inside boilerplate elements, except article headlines. Skip elements that wrap the article."""
        main_spans = [
            (first, end) for first, end, kind, _ in self._regions if kind == MAIN
        ][:1]
        cum_chars = [0, *accumulate(map(len, self._texts))]
        cum_headlines = [0, *accumulate(flags == HEADLINE for flags in self._marks)]
        first_marked = len(self._texts)
        for first, end, is_in_article in reversed(self._furniture):
            if first >= first_marked or any(
                first <= start and stop <= end for start, stop in main_spans
            ):
                continue
            if (
                cum_headlines[end] > cum_headlines[first]
                and not is_in_article
                and 2 * (cum_chars[end] - cum_chars[first]) > cum_chars[-1]
            ):
                continue
            first_marked = first
            for i in range(first, end):
                if not (is_in_article and self._marks[i] == HEADLINE):
                    self._marks[i] |= FURNITURE
