"""Per-row HTML helpers: page title and visible block text.

These are small pure-Python functions applied inside Arrow UDFs; Spark
partitions the pages and runs them in parallel. They use only the standard library parser,
which tolerates the malformed markup found in landed files (unclosed blocks, stray closing
tags, tag-like strings inside scripts).
"""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

UNTITLED = "Untitled Document"

_TITLE_RE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.IGNORECASE | re.DOTALL)
_TAG_RE = re.compile(r"<[^>]*>", re.DOTALL)
_SPACE_RE = re.compile(r"\s+")

# Blocks whose text is kept, and elements whose whole content is dropped.
BLOCK_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6", "p", "li")
DROPPED_TAGS = ("script", "style", "head", "meta", "link")
_VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}


def page_title(content: str | None) -> str:
    """Text of the first title element, entities decoded and blanks collapsed.

    Tags nested in the title are removed. Without a title element, or with an empty one,
    the placeholder 'Untitled Document' is returned.
    """
    if not content:
        return UNTITLED
    m = _TITLE_RE.search(content)
    if not m:
        return UNTITLED
    text = html.unescape(_TAG_RE.sub("", m.group(1)))
    text = _SPACE_RE.sub(" ", text).strip()
    return text or UNTITLED


class _BlockCollector(HTMLParser):
    """Collects the text of every heading, paragraph and list item in document order.

    Each block gathers all text below it, so nested blocks each carry their text. A block
    left open ends when an enclosing element closes; the rest close at end of input.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int | None]] = []
        self.blocks: list[list[str]] = []
        self.dropped = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            return
        slot = None
        if tag in BLOCK_TAGS and not self.dropped:
            slot = len(self.blocks)
            self.blocks.append([])
        if tag in DROPPED_TAGS:
            self.dropped += 1
        self.stack.append((tag, slot))

    def handle_startendtag(self, tag, attrs):
        return

    def handle_endtag(self, tag):
        if not any(t == tag for t, _ in self.stack):
            return
        while self.stack:
            t, _ = self.stack.pop()
            if t in DROPPED_TAGS:
                self.dropped -= 1
            if t == tag:
                break

    def handle_data(self, data):
        if self.dropped:
            return
        piece = data.strip()
        if not piece:
            return
        for _, slot in self.stack:
            if slot is not None:
                self.blocks[slot].append(piece)


_MANY_NEWLINES = re.compile(r"\n{3,}")
_MANY_SPACES = re.compile(r" {2,}")


def block_texts(content: str | None) -> list[str]:
    """Non-empty text of each heading, paragraph and list item, in document order."""
    if not content:
        return []
    parser = _BlockCollector()
    try:
        parser.feed(content)
        parser.close()
    except Exception:
        pass
    out = []
    for pieces in parser.blocks:
        text = "".join(pieces)
        if text:
            out.append(text)
    return out


def page_text(content: str | None) -> str:
    """Block texts joined by a blank line, with runs of newlines and spaces collapsed."""
    text = "\n\n".join(block_texts(content))
    text = _MANY_NEWLINES.sub("\n\n", text)
    text = _MANY_SPACES.sub(" ", text)
    return text.strip()
