"""Cut a web page into blocks of text, each with the open elements around it.

A block is the text between two block-level tags; tags such as ``b`` or ``a`` don't end it. Comments,
scripts, styles and other elements without readable text are left out. Missing end tags and pages that
break off in the middle are fine.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)?/>"
    r"|<(script|style|title|noscript|template|iframe|textarea|select|svg|object)(?=[\s/>])[^>]*>"
    r".*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    # As in browsers, quotes only count where a value begins; elsewhere they are ordinary characters.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset(("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strong sub sup time tt u var wbr").split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends these elements if they are still open and nothing of the second kind is between.
ENDS_ITSELF = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "td": ("tr",),
               "th": ("tr",), "tr": ("table",), "option": ("select",)}
CLOSES_PARAGRAPH = frozenset(("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 "
                              "h6 header hr main nav ol p pre section table ul").split())
# Elements that structure a text; all others can hold a part of the page.
TEXTUAL = frozenset(("address blockquote center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre "
                     "summary table tbody tfoot th thead tr ul").split())


@dataclass
class Block:
    path: tuple[str, ...]  # element names and the words of their class, id and role
    text: str
    linked: int = 0  # characters inside links
    holder: int = 0  # number of the innermost element that can hold a part of the page (0: the page)
    outer: int = 0  # number of the next such element around it


def _names(attributes: str) -> tuple[str, ...]:
    return tuple(part.lower() for found in _NAMES.findall(attributes)
                 for part in _NAME_PARTS.findall("".join(found)))


def _close(elements: list[tuple], name: str, within: tuple = ()) -> None:
    for k in range(len(elements) - 1, -1, -1):
        if elements[k][0] == name:
            del elements[k:]
            return
        if elements[k][0] in within:
            return


def page_blocks(html: str | None) -> list[Block]:
    """Blocks with text, in page order; none for a null or empty page."""
    html = html or ""
    found: list[Block] = []
    elements: list[tuple[str, tuple[str, ...], int, int]] = []
    parts: list[str] = []
    linked = links = count = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(n for name, names, *_ in elements for n in (name, *names)), text, linked,
                               *(elements[-1][2:] if elements else ())))
        parts.clear()
        linked = 0

    at = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += links and tag.start() - at
        at = tag.end()
        name = (tag.group(3) or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag.group(2) else 1
        if name in INLINE:
            continue
        end_block()
        if tag.group(2):
            _close(elements, name)
        elif name not in EMPTY:
            if name in CLOSES_PARAGRAPH:
                _close(elements, "p", ("div", "td", "li", "section", "article"))
            if name in ENDS_ITSELF:
                _close(elements, name, ENDS_ITSELF[name])
            around = elements[-1][2:] if elements else (0, 0)
            if name not in TEXTUAL:
                count += 1
                around = count, around[0]
            elements.append((name, _names(tag.group(4)) if tag.group(4) else (), *around))
    parts.append(html[at:])
    end_block()
    return found
