"""Strip markup and boilerplate from HTML, producing one line per text block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories, in order: void elements, elements never rendered as text, boilerplate, layout containers,
# block-level elements, and elements implicitly closed by the next start tag of the same type.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section table".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "td th tr ul".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, followed by an allowlist of known false positives.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|adsbygoogle|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|dialog|footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|promo|related|replies|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
_ALLOWED_NAME = re.compile(
    r"(has|no|with|without|category|tag)[-_]|(article|entry|post|story)[-_]+header"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on decimal character references with thousands of digits. Truncating them is safe because eight
# significant digits are already outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Line:
    """A block of text extracted from a page.

    Attributes:
        text: The text, with character references decoded and whitespace collapsed.
        link_chars: Number of characters inside links.
        gap: Number of containers opened, closed or removed since the previous line.
        article: 1-based index of the enclosing ``article`` element, or 0 if there is none.
        in_main: Whether the line is inside a ``main`` element.
        is_headline: Whether the line is inside an ``h1`` element.
        slot: Container path id, shared by lines whose ancestor containers have the same sequence of tags and classes.
    """

    text: str
    link_chars: int
    gap: int
    article: int
    in_main: bool
    is_headline: bool
    slot: int


def extract_lines(html: str) -> list[Line]:
    """Return a page's text blocks in document order, excluding scripts, styles, hidden elements and boilerplate.

    Tolerates unclosed tags, unmatched tags and truncated input. As in a browser, an unterminated tag or comment at
    the end of the input is dropped.
    """
    parser = _BoilerplateStripper()
    # Skip close(), which would rescan an unterminated tag from each of its characters.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html) + "\n")
    parser.end_line()
    return parser.lines


class _BoilerplateStripper(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack: list[str] = []
        self._open = Counter()
        self._slots = [0]
        self._slot_numbers: dict[tuple[int, str, str], int] = {}
        # Stack depths of the outermost hidden (or non-text) element and the outermost boilerplate element, if any.
        self._unseen_at: int | None = None
        self._furniture_at: int | None = None
        self._texts: list[str] = []
        self._link_texts: list[str] = []
        self._gap = 0
        self._articles = 0

    @property
    def _showing(self) -> bool:
        return self._unseen_at is None and self._furniture_at is None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.handle_endtag("p")
        if tag == "a" or (tag in _OPTIONAL_END_TAGS and self._stack[-1:] == [tag]):
            self.handle_endtag(tag)
        self._border(tag)
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        if tag == "main" or (
            tag == "h1" and self._open["article"] == 1 and not self.lines
        ):
            # An ancestor of the main element or the leading headline is a wrapper, even if named like boilerplate.
            self._furniture_at = None
        elif self._furniture_at is None and self._is_furniture(tag, attributes):
            self._furniture_at = len(self._stack)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if self._unseen_at is None and (is_hidden or tag in _NON_TEXT_TAGS):
            self._unseen_at = len(self._stack)
        self._articles += tag == "article" and not self._open[tag]
        self._stack.append(tag)
        self._open[tag] += 1
        if tag in _CONTAINER_TAGS:
            path = self._slots[-1], tag, attributes.get("class", "")
            self._slots.append(
                self._slot_numbers.setdefault(path, len(self._slot_numbers) + 1)
            )

    def handle_endtag(self, tag: str) -> None:
        self._border(tag)
        if not self._open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._showing and self._stack[-1] in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _CONTAINER_TAGS:
                self._slots.pop()
            if self._unseen_at == len(self._stack):
                self._unseen_at = None
            if self._furniture_at == len(self._stack):
                self._furniture_at = None

    def handle_data(self, data: str) -> None:
        if self._showing:
            self._texts.append(data)
            if self._open["a"]:
                self._link_texts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` sections as comments, as HTML does. The base parser raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(
                len(" ".join(" ".join(self._link_texts).split())), len(text)
            )
            article = self._articles if self._open["article"] else 0
            in_main = self._open["main"] > 0
            is_headline = self._open["h1"] > 0
            self.lines.append(
                Line(
                    text,
                    link_chars,
                    self._gap,
                    article,
                    in_main,
                    is_headline,
                    self._slots[-1],
                )
            )
            self._gap = 0
        self._texts, self._link_texts = [], []

    def _border(self, tag: str) -> None:
        if self._showing and (tag in _BLOCK_TAGS or tag == "br"):
            self.end_line()
            self._gap += tag in _CONTAINER_TAGS

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if self._open["article"] and tag in ("header", "article"):
            # Keep an article's header, which contains its headline. Nested articles are reader comments.
            return tag == "article"
        if tag in _BOILERPLATE_TAGS:
            return True
        if (
            not attributes
            or tag in ("html", "body")
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        names = _CAMEL_CASE_BOUNDARY.sub(
            "-", " ".join(attributes.get(attr, "") for attr in ("class", "id", "role"))
        )
        return any(
            _BOILERPLATE_NAME.search(name) and not _ALLOWED_NAME.match(name)
            for name in names.lower().split()
        )
