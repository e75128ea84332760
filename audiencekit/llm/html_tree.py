"""A web page as a small tree of elements with the text that stands directly in each.

Tags may be left open, closed twice or cut off; every page gives a tree.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# A comment or declaration, or the name that begins a tag.
BEGIN = re.compile(r"<(?:(!--)|([!?])|(/?)([A-Za-z][^\s/>]*))")
# An attribute's name, up to its value if it has one. A quote that stands alone is part of a name.
NAME = re.compile(r"[\s/]*([^\s/>][^\s/>=]*)(\s*=\s*)?")
PLAIN_VALUE = re.compile(r"[^\s>]*")
TAG_END = re.compile(r"[\s/]*>")
WORD = re.compile(r"[a-z]+")
# In a name such as `has-sidebar`, what follows is not the element itself.
NOT_ITSELF = {"has", "with", "without", "no", "not", "is", "hide", "show", "js"}
# Elements whose content is not text for readers.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "textarea", "select", "head"}
VERBATIM = {"script", "style", "textarea", "iframe", "noscript"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# An element that ends when one of these begins in it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def named_words(value: str) -> set[str]:
    """The words of a class, role or id, but for those after a word such as `has`."""
    words = set()
    for name in value.lower().split():
        for word in WORD.findall(name):
            if word in NOT_ITSELF:
                break
            words.add(word)
    return words


class Page:
    """Elements in page order: tags, parents (-1 for the root), attributes, and the page's text pieces.

    `hints` holds the words of each element's class, role and label, and `ids` those of its id.
    `pieces` holds (element, text), with (-1, "") wherever a block begins or ends. The page is
    read once from front to end, so broken markup takes no longer than any other."""

    def __init__(self, html: str):
        self.tags, self.parents, self.attributes = ["html"], [-1], [{}]
        self.hints, self.ids = [frozenset()], [frozenset()]
        self.pieces: list[tuple[int, str]] = []
        # Open elements, the places of blocks among them, and how many there are of each tag.
        self.path, self.blocks, self.open_tags = [0], [0], Counter()
        self.last_quote = {quote: html.rfind(quote) for quote in "\"'"}
        at = 0
        while found := BEGIN.search(html, at):
            self._text(self.path[-1], html[at:found.start()])
            comment, declaration, closing, tag = found.groups()
            if comment or declaration:
                end = "-->" if comment else ">"
                close = html.find(end, found.end())
                at = close + len(end) if close >= 0 else len(html)
                continue
            attributes, at = self._attributes(html, found.end())
            tag = tag.lower()
            if tag not in INLINE:
                self.pieces.append((-1, ""))
            if closing:
                if self.open_tags[tag]:
                    while self._close() != tag:
                        pass
            elif tag not in EMPTY and tag not in ("html", "body"):
                self._open(tag, attributes)
                if tag in VERBATIM:
                    end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                    self._close()
        self._text(self.path[-1], html[at:])

    def _attributes(self, html: str, at: int) -> tuple[dict[str, str], int]:
        """Attributes of a tag whose name ends at `at`, and where the tag ends; one cut off ends with the page."""
        found: dict[str, str] = {}
        while not (end := TAG_END.match(html, at)):
            name = NAME.match(html, at)
            if not name:
                return found, len(html)
            at, value = name.end(), ""
            if name[2]:
                quote = html[at:at + 1]
                if at < self.last_quote.get(quote, -1):
                    close = html.index(quote, at + 1)
                    at, value = close + 1, html[at + 1:close]
                else:
                    value = PLAIN_VALUE.match(html, at)[0]
                    at += len(value)
            found.setdefault(name[1].lower(), value)
        return found, end.end()

    def _close(self) -> str:
        """End the innermost open element; returns its tag."""
        tag = self.tags[self.path.pop()]
        self.open_tags[tag] -= 1
        if self.blocks[-1] == len(self.path):
            self.blocks.pop()
        return tag

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in INLINE and self.blocks[-1]:
            outer = self.tags[self.path[self.blocks[-1]]]
            if outer == "p" or tag in ENDED_BY.get(outer, ()):
                while self._close() != outer:
                    pass
        self.tags.append(tag)
        self.parents.append(self.path[-1])
        self.attributes.append(attributes)
        self.hints.append(frozenset(named_words(" ".join(attributes[name] for name in ("class", "role", "aria-label") if name in attributes))))
        self.ids.append(frozenset(named_words(attributes.get("id", ""))))
        if tag not in INLINE:
            self.blocks.append(len(self.path))
        self.path.append(len(self.tags) - 1)
        self.open_tags[tag] += 1

    def _text(self, element: int, text: str) -> None:
        if text:
            self.pieces.append((element, unescape(text) if "&" in text else text))

    def text_of(self, chosen: list[bool]) -> str:
        """The text of the chosen elements: white space in a block is one space, and so is what joins blocks."""
        out, block = [], []
        for element, text in [*self.pieces, (-1, "")]:
            if element >= 0:
                if chosen[element]:
                    block.append(text)
            elif block:
                out.append(" ".join("".join(block).split()))
                block = []
        return " ".join(filter(None, out))
