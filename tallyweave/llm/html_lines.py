"""Strip the markup from an HTML page, extracting its text lines and their enclosing elements."""

import html
import re
import sys
from collections import Counter
from dataclasses import dataclass

# HTML tags grouped by their effect on the rendered text.
_UNRENDERED_TAGS = "script style title textarea noscript template iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Tags and naming-attribute keywords that identify the boilerplate around an article.
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# An article's body has started once it has more lines than a headline, a subtitle and a byline.
_LEAD_LINES = 3

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <(?P<unrendered>{"|".join(_UNRENDERED_TAGS)})(?=[\s>]).*?(?:</(?P=unrendered)\s*>|\Z)
       | <(?P<closing>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+)(?:>|\Z)
       | <[!?][^<>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated names, and modifier or taxonomy names (e.g. `has-*`, `tag-*`) that don't describe the element's role.
_IGNORED_NAME_PATTERN = re.compile(
    r"\b[a-z]*+\d++[a-z]\w*+|(?<![\w-])(?:has|no|tag|category)-[\w-]++", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d++ )?(?:(?:reader |user )?comments|kommentare|commentaires|comentarios)(?: ?\(\d++\))?:?"
    r"|\d++ (?:comment|reply|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the context it inherits from its ancestors."""

    tag: str
    look: int = (
        0  # Structural hash, equal for elements with the same path of tags, classes and ids.
    )
    is_named: bool = False
    container: "Element | None" = None
    parent: "Element | None" = None  # Nearest enclosing container.
    article: "Element | None" = None
    furniture: "Element | None" = None
    opened_at: int = 0
    own_lines: int = (
        0  # For an article, the number of non-boilerplate lines seen so far.
    )
    end_line: int = sys.maxsize
    characters: int = 0
    holds_headline: bool = False


@dataclass(slots=True)
class Line:
    """The text of one block element."""

    text: str
    block: Element
    has_link: bool


def extract_content_lines(page: str) -> list[Line]:
    """Return a page's text lines in order, excluding link lists and boilerplate identified by the markup.

    Reader comments are detected by their element's name, as articles nested in an article whose body has started, or by
    a subheading such as "3 comments". Such a subheading excludes the rest of its container, up to the next `h1`.
    """
    parser, position = _HtmlLineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


class _HtmlLineParser:
    """Tracks element nesting and implicitly closes unclosed elements, as browsers do."""

    def __init__(self) -> None:
        root = Element("")
        root.container = root
        self._open = [root]
        self._blocks = [root]
        self._open_tags = Counter()
        self._characters = 0
        self._parts: list[tuple[str, bool, Element | None]] = []
        self._lines: list[tuple[Element, list[tuple[str, bool, Element | None]]]] = []

    def add_text(self, text: str) -> None:
        if text:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
            self._parts.append(
                (text, self._open_tags["a"] > 0, self._open[-1].furniture)
            )
            self._characters += len(text.strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            innermost_tag = self._blocks[-1].tag
            if tag != "br" and (
                innermost_tag == "p" or innermost_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(innermost_tag)
        if (
            tag in _VOID_TAGS
            or raw_attrs == "/"
            or raw_attrs.endswith((" /", '"/', "'/"))
        ):
            return
        parent = self._open[-1]
        attrs = {
            name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        element = Element(
            tag,
            hash((parent.look, tag, attrs.get("class"), attrs.get("id"))),
            opened_at=self._characters,
        )
        element.is_named = "class" in attrs
        # A table cell with block-level children acts as a layout container, like a `div`.
        parent_container = (
            parent if parent.tag == "td" and tag in _BLOCK_TAGS else parent.container
        )
        element.container = element if tag in _CONTAINER_TAGS else parent_container
        element.parent = parent_container
        element.article = parent.article or (element if tag == "article" else None)
        is_reply = (
            tag == "article"
            and parent.article
            and parent.article.own_lines > _LEAD_LINES
        )
        element.furniture = (
            element
            if is_reply or _is_boilerplate(tag, attrs, parent)
            else parent.furniture
        )
        element.holds_headline = tag in ("h1", "main")
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                continue

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._open) > 1:
            self._close_innermost()
        lines, comments_end = [], 0
        for line_idx, (block, parts) in enumerate(self._lines):
            content_parts = [
                (text, is_link)
                for text, is_link, boilerplate in parts
                if not boilerplate or self._wraps(boilerplate)
            ]
            line = " ".join("".join(text for text, _ in content_parts).split())
            has_link = any(is_link for _, is_link in content_parts)
            if block.tag == "h1":
                comments_end = 0
            elif (
                block.tag in _HEADING_TAGS
                and not has_link
                and _COMMENTS_HEADING_PATTERN.fullmatch(line)
            ):
                comments_end = max(comments_end, block.container.end_line)
            if (
                line
                and line_idx >= comments_end
                and not _is_link_heavy(block, content_parts)
            ):
                lines.append(Line(line, block, has_link))
        return lines

    def _wraps(self, element: Element) -> bool:
        """Return whether apparent boilerplate actually wraps the main content, as in `<div class="with-sidebar">`."""
        return (
            element.holds_headline
            and element.tag != "header"
            and 2 * element.characters > self._characters
        )

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        element.characters = self._characters - element.opened_at
        self._open[-1].holds_headline |= element.holds_headline
        self._open_tags[element.tag] -= 1
        if element is self._blocks[-1]:
            self._end_line()
            self._blocks.pop()
        element.end_line = len(self._lines)
        return element

    def _end_line(self) -> None:
        if self._parts:
            block = self._blocks[-1]
            if block.article and any(
                not boilerplate and not text.isspace()
                for text, _, boilerplate in self._parts
            ):
                block.article.own_lines += 1
            self._lines.append((block, self._parts))
            self._parts = []


def _is_boilerplate(tag: str, attrs: dict[str, str], parent: Element) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.article):
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return True
    names = _IGNORED_NAME_PATTERN.sub(
        " ", " ".join(attrs.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
    return not tokens.isdisjoint(_BOILERPLATE_KEYWORDS) or (
        "header" in tokens and not parent.article
    )


def _is_link_heavy(block: Element, parts: list[tuple[str, bool]]) -> bool:
    """Return whether a line is mostly link text. Paragraphs and headings inside an article are exempt."""
    if not any(is_link for _, is_link in parts) or (
        block.article and (block.tag == "p" or block.tag in _HEADING_TAGS)
    ):
        return False
    alnum_counts = [(sum(map(str.isalnum, text)), is_link) for text, is_link in parts]
    return sum(count for count, is_link in alnum_counts if is_link) > 0.8 * sum(
        count for count, _ in alnum_counts
    )
