"""Parse a web page into text runs and their enclosing elements, tolerating malformed HTML."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

from xxhash import xxh3_64_intdigest

# HTML tag categories: not rendered as text, void (no content), and block-level.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|noframes|noembed|iframe|xmp"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to (open tags it implicitly closes, tags that prevent this if nested in between).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?][^>]*+>?
            | ({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
         )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
# A character reference this long decodes to U+FFFD, but may exceed Python's int conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text runs from `start` (inclusive) to `stop` (exclusive).

    `subtree` is a hash of its tag, text and descendants. It ignores attributes and the amount of
    whitespace, so a menu has the same hash on every page regardless of which entry is active.
    """

    tag: str
    attributes: str
    start: int
    stop: int
    subtree: int

    @property
    def is_block(self) -> bool:
        """Whether this is a block-level element."""
        return self.tag in _BLOCK_TAGS


class Page:
    """A parsed HTML page.

    `runs` holds the decoded text in document order, with an empty run at each block boundary.
    `elements` holds the elements that contain text, in post-order (descendants first).
    """

    def __init__(self, source: str):
        self.runs: list[str] = []
        self.elements: list[Element] = []
        self._open: list[tuple[str, str, int, list[str]]] = [("html", "", 0, [])]
        self._depths: dict[str, list[int]] = defaultdict(list)
        parts = _MARKUP.split(source)
        self._add_text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag:
                self._add_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        text = (
            html.unescape(_OVERLONG_CHAR_REF.sub("&#65533", text))
            if "&" in text
            else text
        )
        if text:
            self.runs.append(text)
            self._open[-1][3].extend(text.split())

    def _add_tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if name != tag:
            self._close((name,))
        elif name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in _BLOCK_TAGS:
            if name == tag and name != "br":
                self._close(("p",))
            self.runs.append("")
        if (
            name == tag
            and name not in _VOID_TAGS
            and (name in _BLOCK_TAGS or attributes[-1:] != "/")
        ):
            self._depths[name].append(len(self._open))
            self._open.append((name, attributes, len(self.runs), []))

    def _close(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        for tag in tags:
            if depths := self._depths[tag]:
                if all(
                    self._depths[scope_tag][-1:] < depths[-1:]
                    for scope_tag in scope_tags
                ):
                    self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, attributes, start, content = self._open.pop()
            del self._depths[tag][-1:]
            if content:
                subtree_hash = (
                    xxh3_64_intdigest(f"{tag} {' '.join(content)}".encode()) >> 1
                )
                self.elements.append(
                    Element(tag, attributes, start, len(self.runs), subtree_hash)
                )
                if self._open:
                    self._open[-1][3].append(f"<{subtree_hash}>")
