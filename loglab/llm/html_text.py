"""Extract the readable text, title and links from an HTML page in linear time."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that begin a new line of text.
BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th title tr ul"
).split()

# Markup that is never rendered. If unclosed, it extends to the end of the page.
HIDDEN_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
# Quoted values may contain `>`. `<` is never allowed, so scanning an unclosed tag stops at the next tag.
ATTRIBUTES = r"""[^<>"']*(?:(?:"[^<"]*"|'[^<']*')[^<>"']*)*>|[^<>]*>"""
BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(BLOCK_ELEMENTS)})(?:>|[\s/](?:{ATTRIBUTES}))", re.I
)
ANY_TAG = re.compile(rf"<[/!?A-Za-z](?:{ATTRIBUTES})")
TITLE = re.compile(r"<title(?:\s[^<>]*)?>([^<]*)", re.I)
LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^<"]*)"|'([^<']*)'|([^\s<>"']+))""", re.I
)
DECLARED_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
# HTML requires a page to declare its character set within this many bytes.
CHARSET_PRESCAN_BYTES = 1024


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]


def decode_page(payload: bytes, content_type: str) -> str:
    """Decode with the Content-Type charset, falling back to the page's own, then UTF-8. Invalid bytes are replaced."""
    charset_match = DECLARED_CHARSET.search(
        content_type.encode()
    ) or DECLARED_CHARSET.search(payload, 0, CHARSET_PRESCAN_BYTES)
    try:
        text = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def extract_page_content(html: str) -> Page:
    """Extract the title, links and text (one line per block, with entities unescaped and whitespace collapsed)."""
    visible_html = HIDDEN_MARKUP.sub("", html).replace("\n", " ")
    blocks = ANY_TAG.sub("", BLOCK_TAG.sub("\n", visible_html)).split("\n")
    title_match = TITLE.search(visible_html)
    return Page(
        title=_to_plain_text(title_match[1]) if title_match else None,
        text="\n".join(filter(None, map(_to_plain_text, filter(None, blocks)))),
        links=[
            unescape_character_references("".join(groups)).strip()
            for groups in LINK.findall(visible_html)
        ],
    )


def unescape_character_references(markup: str) -> str:
    """Replace HTML character references with the corresponding characters."""
    try:
        return unescape(markup)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's integer string conversion limit.
        return markup


def _to_plain_text(markup: str) -> str:
    text = unescape_character_references(markup)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
