"""Tokenise HTML into block element start tokens, end tokens and text blocks.

A token's ``key`` includes its path from the root, so the same tag or text under different paths
produces different tokens. Missing and unmatched end tags are handled much as they are in browsers.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches a comment, a declaration, a raw text element, or a tag (slash, name and attributes).
ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags by category: text blocks, containers, and void elements (which have no end tag).
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary"
    " table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
LANDMARK_TAGS = {"article", "main"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the elements it implicitly closes while they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead", "tbody"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog"
    " disclaimer discussion foot footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes with these prefixes describe an element's state or topic rather than its role.
MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the token range from ``first`` to ``end`` (exclusive)."""

    tag: str
    path: int
    parent: "Element | None" = None
    is_named: bool = False
    is_furniture: bool = False
    first: int = 0
    end: int = 0
    children: dict[int | str, int] = field(default_factory=dict)

    @property
    def is_repeated(self) -> bool:
        return self.parent is not None and self.parent.children[self.path] > 1

    def with_ancestors(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Token:
    """The start or end of ``element``, or a block of ``text`` directly inside it."""

    key: int
    element: Element
    text: str = ""
    link_chars: int = 0


def tokenise(html: str) -> list[Token]:
    """Tokenise an HTML page. Every start token has a matching end token."""
    parser, position = _PageParser(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, name, attributes = match.groups()
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


def find_non_boilerplate_blocks(tokens: list[Token]) -> list[int]:
    """Return the indices of text blocks that are not inside a boilerplate element.

    The boilerplate flag is ignored on wrappers: elements that contain most of the page's text as
    well as its ``main`` element or headline, such as a form around the whole page. The headline in
    an article's own header is also kept.
    """
    block_indices, index, page_length = [], 0, _text_length(tokens)
    while index < len(tokens):
        element = tokens[index].element
        if element.is_furniture and index == element.first:
            if not _is_wrapper(element, tokens[index : element.end], page_length):
                if element.parent.tag in LANDMARK_TAGS:
                    text_indices = [
                        i for i in range(index, element.end) if tokens[i].text
                    ]
                    block_indices += [
                        i for i in text_indices if tokens[i].element.tag == "h1"
                    ]
                index = element.end
                continue
        if tokens[index].text:
            block_indices.append(index)
        index += 1
    return block_indices


def _is_wrapper(
    element: Element, element_tokens: list[Token], page_length: int
) -> bool:
    return (
        (element.tag == "form" or element.tag not in BOILERPLATE_TAGS)
        and 2 * _text_length(element_tokens) > page_length
        and any(token.element.tag in ("main", "h1") for token in element_tokens)
    )


def _text_length(tokens: list[Token]) -> int:
    return sum([len(token.text) for token in tokens])


class _PageParser:
    def __init__(self):
        self.tokens: list[Token] = []
        self.element = Element("body", 0)
        self.open_blocks: dict[str, int] = defaultdict(int)
        self.pieces: list[str] = []
        self.link_chars, self.link_owner = 0, None
        # Inline boilerplate suppresses all text until its tag or the enclosing block closes.
        self.muting_tag = ""
        self.muting_depth = 0
        self.muting_owner = None

    def add_text(self, text: str) -> None:
        if not self.muting_depth:
            if "&" in text:
                text = unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
            self.pieces.append(text)
            if self.link_owner:
                self.link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self.element.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_innermost()
            self._open_block(tag, *_classify_element(tag, attributes))
        elif tag in ("br", "hr"):
            self._end_text()
        elif tag in VOID_TAGS or tag in ("html", "head", "body"):
            pass
        elif self.muting_depth:
            self.muting_depth += tag == self.muting_tag and not attributes.endswith("/")
        elif _classify_element(tag, attributes)[1] and not attributes.endswith("/"):
            if tag != "span" or not self.open_blocks["pre"]:
                self.muting_tag, self.muting_depth, self.muting_owner = (
                    tag,
                    1,
                    self.element,
                )
        elif tag == "a" and "href" in attributes.lower():
            self.link_owner = self.element

    def close(self, tag: str) -> None:
        if self.open_blocks[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_text()
        elif self.muting_depth:
            self.muting_depth -= tag == self.muting_tag
        elif tag == "a":
            self.link_owner = None

    def finish(self) -> list[Token]:
        while self.element.parent:
            self._close_innermost()
        self._end_text()
        self.element.end = len(self.tokens)
        return self.tokens

    def _open_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self._end_text()
        parent, segment = self.element, f"<{tag} {name}"
        if tag in ("div", "td") and not name:
            # Unnamed containers can only be distinguished by their position among siblings.
            parent.children[tag] = parent.children.get(tag, 0) + 1
            segment += str(parent.children[tag])
        path = _hash_path(parent.path, segment)
        parent.children[path] = parent.children.get(path, 0) + 1
        self.element = Element(
            tag, path, parent, bool(name), is_boilerplate, len(self.tokens)
        )
        self.open_blocks[tag] += 1
        self.tokens.append(Token(path, self.element))

    def _close_innermost(self) -> str:
        self._end_text()
        closed, self.element = self.element, self.element.parent
        self.tokens.append(Token(~closed.path, closed))
        closed.end = len(self.tokens)
        self.open_blocks[closed.tag] -= 1
        if closed is self.link_owner:
            self.link_owner = None
        if closed is self.muting_owner:
            self.muting_depth = 0
        return closed.tag

    def _end_text(self) -> None:
        if self.pieces:
            text = "".join(self.pieces).strip()
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            if text:
                key = _hash_path(~self.element.path, text)
                self.tokens.append(Token(key, self.element, text, self.link_chars))
            self.pieces, self.link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name (first class, or id without digits) and its boilerplate flag."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(attr, "") for attr in ("class", "id", "role")).split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(MODIFIER_CLASS_PREFIXES)
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
        or tag not in HEADING_TAGS
        and not BOILERPLATE_WORDS.isdisjoint(
            word.lower() for word in NAME_WORD_PATTERN.findall(semantic_names)
        )
    )
    has_class = bool(values.get("class", "").strip())
    name = names[0] if has_class else re.sub(r"\d+", "", "".join(names[:1]))
    return re.sub(r"[-_]\d+|\d{3,}", "", name), is_boilerplate


def _hash_path(path: int, segment: str) -> int:
    return xxh3_64_intdigest(segment, path % 2**64) >> 1
