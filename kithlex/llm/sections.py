"""Process very long texts one section at a time.

Arrays derived from a text take up to a hundred bytes per character. Building them per section bounds task memory
without truncating the text.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np

SECTION_CHARS = 1 << 19

# Context added on each side of a section that is split without regard to word boundaries.
MARGIN_CHARS = 1 << 14

_WHITE_SPACE = re.compile(r"\s", re.ASCII)


def separate_long_texts(texts: Sequence[str]) -> tuple[list[str], dict[int, str]]:
    """Return the texts with any longer than a section replaced by an empty string, and the long texts by index."""
    long_texts = {
        row_index: text
        for row_index, text in enumerate(texts)
        if len(text) > SECTION_CHARS
    }
    return [
        "" if row_index in long_texts else text for row_index, text in enumerate(texts)
    ], long_texts


def split_sections(text: str, boundary: re.Pattern = _WHITE_SPACE) -> Iterator[str]:
    """Yield consecutive sections of a text, splitting just before a ``boundary`` match so that words stay intact."""
    start = 0
    while match := boundary.search(text, start + SECTION_CHARS):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_sections_with_context(text: str) -> Iterator[tuple[range, int, str]]:
    """Yield each section's character range, plus the start offset and text of an excerpt that includes its margins."""
    for start in range(0, len(text), SECTION_CHARS):
        section_range = range(start, start + SECTION_CHARS)
        offset = max(start - MARGIN_CHARS, 0)
        yield section_range, offset, text[offset : section_range.stop + MARGIN_CHARS]


def count_by_sections(
    count: Callable[[list[str]], np.ndarray], texts: Sequence[str]
) -> np.ndarray:
    """Compute ``count(texts)``, processing long texts section by section.

    Counts must be additive, with each word's contribution depending only on that word and the previous one.
    """
    short_texts, long_texts = separate_long_texts(texts)
    counts = count(short_texts)
    for row_index, text in long_texts.items():
        last_word = ""
        for section in split_sections(text):
            combined_counts, overlap_counts = count([last_word + section, last_word])
            counts[row_index] += combined_counts - overlap_counts
            last_word = "".join((last_word + section).rsplit(maxsplit=1)[-1:])
    return counts
