"""Tolerant extraction of a page's head fields and headline blocks.

A small per-page helper built on the standard library's ``html.parser``: tag and
attribute names are case-insensitive, entities are decoded, script and style contents
are text rather than markup, an end tag closes the most recent open element of its
name (and everything opened inside it), an end tag with no open element is ignored,
and elements still open at the end close there.

Extracted per page:
* the text of the first ``<title>`` (None when it is empty, a default when absent);
* the ``content`` of the first ``<meta>`` whose ``property`` is exactly the wanted
  value (a default when absent or without content);
* every ``<div>`` (or another tag) whose class attribute has the wanted token, in
  start-tag order, nested ones included: its text nodes, each stripped and joined with
  no separator (script, style and comments excluded), and the ``href`` of the first
  ``<a>`` inside it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

NO_TITLE = "No title found"
NO_OG_TITLE = "No og:title found"
NO_LINK = "No link"

# Elements that never hold content, so a start tag does not open anything.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
})
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    link: str | None = None
    link_seen: bool = False

    @property
    def title(self) -> str:
        return "".join(self.parts)


@dataclass
class PageExtract:
    title: str | None
    og_title: str
    blocks: list[Block]


class _Extractor(HTMLParser):
    def __init__(self, block_tag: str, block_class: str, meta_property: str):
        super().__init__(convert_charrefs=True)
        self.block_tag = block_tag
        self.block_class = block_class
        self.meta_property = meta_property
        self.stack: list[tuple[str, int | None]] = []
        self.blocks: list[Block] = []
        self.title_parts: list[str] | None = None
        self.title_open = False
        self.title_done = False
        self.og_title: str | None = None
        self.og_done = False
        self.text: list[str] = []

    def _end_text(self):
        """Close the current text node. The parser may hand one over in several pieces."""
        text = "".join(self.text).strip()
        self.text = []
        if text:
            for b in self._open_blocks():
                b.parts.append(text)

    def handle_comment(self, data):
        self._end_text()

    def handle_decl(self, decl):
        self._end_text()

    def unknown_decl(self, data):
        self._end_text()

    def handle_pi(self, data):
        self._end_text()

    def close(self):
        super().close()
        self._end_text()

    def _open_blocks(self):
        return [self.blocks[i] for _, i in self.stack if i is not None]

    def handle_starttag(self, tag, attrs):
        self._end_text()
        a = {}
        for k, v in attrs:
            a[k] = v
        if tag == "meta" and not self.og_done and a.get("property") == self.meta_property:
            self.og_done = True
            self.og_title = a.get("content")
        if tag == "a":
            for b in self._open_blocks():
                if not b.link_seen:
                    b.link_seen = True
                    b.link = a.get("href")
        if tag == "title" and not self.title_done and not self.title_open:
            self.title_open = True
            self.title_parts = []
        if tag in VOID_ELEMENTS:
            return
        idx = None
        if tag == self.block_tag and self.block_class in (a.get("class") or "").split():
            idx = len(self.blocks)
            self.blocks.append(Block())
        self.stack.append((tag, idx))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._end_text()
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.stack[pos][0] == tag:
                del self.stack[pos:]
                break
        if self.title_open and not any(name == "title" for name, _ in self.stack):
            self.title_open = False
            self.title_done = True

    def handle_data(self, data):
        if self.title_open and self.title_parts is not None:
            self.title_parts.append(data)
        if self.stack and self.stack[-1][0] in RAW_TEXT_ELEMENTS:
            return
        self.text.append(data)


def extract_page(html: str, block_tag: str = "div", block_class: str = "post__title",
                 meta_property: str = "og:title") -> PageExtract:
    """Head fields and headline blocks of one page."""
    p = _Extractor(block_tag, block_class, meta_property)
    p.feed(html)
    p.close()
    if p.title_parts is None:
        title = NO_TITLE
    else:
        title = "".join(p.title_parts) or None
    og = p.og_title if p.og_title is not None else NO_OG_TITLE
    return PageExtract(title, og, p.blocks)
