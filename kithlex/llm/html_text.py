"""Extract the visible text, title, meta tags and links of an HTML page in one pass, tolerating malformed markup.

A page is parsed in sections roughly the size of its input chunks. Only individual tags, the title, and links with
their enclosed content are buffered in full, regardless of length.
"""

import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

from kithlex.llm.spool import Spool

# Elements that begin a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul".split()
)
_CELL_TAGS = ("td", "th")

# The URL attribute of each element that references another resource.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
} | dict.fromkeys(
    ("audio", "embed", "iframe", "img", "script", "source", "video"), "src"
)

# Every alternative can match to the end of the page, so unclosed markup is not rescanned.
_ATTRIBUTE_LIST_PATTERN = r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: (script|style|template|title)(?=[\s/>]) {_ATTRIBUTE_LIST_PATTERN} (.*?) (?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*+) {_ATTRIBUTE_LIST_PATTERN}
            | !--.*?(?:-->|\Z)
            | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Variants for a partially read page, where an open quote may be closed in a later chunk.
_PARTIAL_ATTRIBUTE_LIST_PATTERN = (
    r"""((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?"""
)
_PARTIAL_MARKUP_PATTERN = re.compile(
    _MARKUP_PATTERN.pattern.replace(
        _ATTRIBUTE_LIST_PATTERN, _PARTIAL_ATTRIBUTE_LIST_PATTERN
    ),
    _MARKUP_PATTERN.flags,
)

# No code point has this many digits, and parsing an integer with thousands of digits raises an error.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# A possibly incomplete character reference or closing tag at the end of a chunk.
_PARTIAL_CHARREF_PATTERN = re.compile(r"&(?:#[xX]?[0-9a-fA-F]*|[^\t\n\f <&#;]{0,32})")
_PARTIAL_CLOSING_TAG_PATTERN = re.compile(r"<(?:/[a-z]{0,8}\s*)?", re.IGNORECASE)

# Collapse whitespace in chunks of this many characters, because splitting allocates an object per word.
_COLLAPSED_CHARS = 1 << 18

# Flush links to the spool once this many are complete.
_HELD_LINKS = 256


@dataclass
class ParsedPage:
    title: str | None = None
    body: Spool = field(default_factory=Spool)
    """The lines of text, excluding the title."""
    metas: Spool = field(default_factory=Spool)
    links: Spool = field(default_factory=Spool)
    """Comma-separated JSON objects, like ``metas``."""

    def text(self) -> Iterator[bytes]:
        """Yield the title and body text as UTF-8 chunks."""
        if self.title:
            yield self.title.encode() + (b"\n" if self.body else b"")
        yield from self.body

    def outline(self) -> Iterator[bytes]:
        """Yield the chunks of a JSON object containing the title, meta tags and links."""
        yield f'{{"Title": {json.dumps(self.title, ensure_ascii=False)}, "Metas": ['.encode()
        yield from self.metas
        yield b'], "Links": ['
        yield from self.links
        yield b"]}"


class _LineWriter:
    """Writes text incrementally, with one space between words and one line feed between non-empty lines."""

    def __init__(self, write: Callable[[str], None]) -> None:
        self._write = write
        self._gap = ""
        self._has_begun = False

    def add(self, text: str) -> None:
        for start in range(0, len(text), _COLLAPSED_CHARS):
            chunk = text[start : start + _COLLAPSED_CHARS]
            if chunk[0].isspace():
                self._gap = self._gap or " "
            if collapsed := " ".join(chunk.split()):
                self._write(self._gap + collapsed if self._has_begun else collapsed)
                self._gap, self._has_begun = " " if chunk[-1].isspace() else "", True

    def end_line(self) -> None:
        self._gap = "\n"


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value_groups))
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(source)
    }


def _join_text_runs(runs: list[str]) -> str:
    parts: list[str] = []
    _LineWriter(parts.append).add("".join(runs))
    return "".join(parts)


def _append_json_objects(spool: Spool, objects: list[dict[str, str]]) -> None:
    if objects:
        spool.write(
            (", " if spool else "") + json.dumps(objects, ensure_ascii=False)[1:-1]
        )


def _find_partial_suffix(
    html: str, search_start: int, delimiter: str, pattern: re.Pattern
) -> int:
    """Return the index of the last ``delimiter`` if the suffix from there matches ``pattern``, else ``len(html)``."""
    start = html.rfind(delimiter, search_start)
    return start if start >= 0 and pattern.fullmatch(html, start) else len(html)


def _split_incomplete_markup(html: str) -> tuple[str, str]:
    """Split a partial page into a prefix that parses independently of later input and a remainder to buffer.

    For an unclosed comment, script, style or template, only its opening and any partial terminator are buffered.
    """
    (last_match,) = deque(_PARTIAL_MARKUP_PATTERN.finditer(html), 1) or [None]
    if not last_match or last_match.end() < len(html):
        start = last_match.end() if last_match else 0
        split_at = min(
            _find_partial_suffix(html, start, "&", _PARTIAL_CHARREF_PATTERN),
            _find_partial_suffix(html, start, "<", _PARTIAL_CLOSING_TAG_PATTERN),
        )
        return html[:split_at], html[split_at:]
    if (
        html.startswith("<!--", last_match.start())
        and len(html) - last_match.start() > 7
    ):
        return html[: last_match.start()], f"<!--{html[-3:]}"
    if (
        last_match.start(3) < last_match.end(3) == len(html)
        and last_match[1].lower() != "title"
    ):
        partial_closing_tag = html[
            _find_partial_suffix(
                html, last_match.start(3), "<", _PARTIAL_CLOSING_TAG_PATTERN
            ) :
        ]
        return (
            html[: last_match.start()],
            html[last_match.start() : last_match.start(3)] + partial_closing_tag,
        )
    return html[: last_match.start()], html[last_match.start() :]


def _iter_sections(chunks: Iterable[str]) -> Iterator[str]:
    """Regroup input chunks into sections that can be parsed independently."""
    buffer, buffer_size, remainder_size = [], 0, 0
    for chunk in chunks:
        # Rescan the remainder only after the buffer has doubled, to keep the running time linear.
        if buffer_size > 2 * remainder_size:
            section, remainder = _split_incomplete_markup("".join(buffer))
            buffer = [remainder]
            buffer_size = len(remainder)
            remainder_size = len(remainder)
            yield section
        buffer.append(chunk)
        buffer_size += len(chunk)
    html, buffer = "".join(buffer), []
    yield html


def _iter_markup_and_text(section: str) -> Iterator[tuple]:
    """Iterate over each markup match's groups and the text after it. Leading text has ``None`` for every group."""
    parts = [None] * 5 + _MARKUP_PATTERN.split(
        _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", section)
    )
    return zip(*(parts[offset::6] for offset in range(6)))


def parse_page(html: str | Iterable[str]) -> ParsedPage:
    """Parse HTML into one whitespace-collapsed line per block element, skipping scripts, styles and comments.

    The input may be a string or an iterable of chunks split at arbitrary positions.
    """
    page = ParsedPage()
    writer = _LineWriter(page.body.write)
    links = []
    anchor = None
    for section in [html] if isinstance(html, str) else _iter_sections(html):
        runs, metas = [], []
        for (
            hidden_tag,
            hidden_attributes,
            content,
            tag,
            attributes,
            text,
        ) in _iter_markup_and_text(section):
            tag = (tag or hidden_tag or "").lower()
            text = unescape(text)
            if anchor and tag in ("a", "/a"):
                link, anchor_runs = anchor
                link["text"], anchor = _join_text_runs(anchor_runs), None
            if tag in _LINK_ATTRIBUTES:
                url_attribute = _LINK_ATTRIBUTES[tag]
                if (
                    url := _parse_attributes(attributes or hidden_attributes or "").get(
                        url_attribute
                    )
                ) is not None:
                    if not anchor and len(links) >= _HELD_LINKS:
                        _append_json_objects(page.links, links)
                        links = []
                    links.append(
                        {"path": f"{tag.upper()}@/{url_attribute}", "url": url}
                    )
                    anchor = (links[-1], []) if tag == "a" else anchor
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag == "title" and page.title is None:
                page.title = _join_text_runs([unescape(content or "")])
            if (element := tag.lstrip("/")) in _BLOCK_TAGS:
                writer.add("".join(runs))
                writer.end_line()
                runs = []
            elif element in _CELL_TAGS:
                runs.append(" ")
            runs.append(text)
            if anchor and text:
                anchor[1].append(text)
        writer.add("".join(runs))
        _append_json_objects(page.metas, metas)
    _append_json_objects(page.links, links)
    return page
