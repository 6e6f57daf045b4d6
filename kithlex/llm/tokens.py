"""Tokenize text with a ``tokenizers`` file. Token ids are serialized as little-endian uint32 values."""

import codecs
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache, partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from kithlex.llm.sections import split_sections, separate_long_texts

ID_BYTES = 4

# Per-worker word cache limits: number of entries and bytes per word.
_CACHED_WORDS = 400_000
_CACHED_BYTES = 64

# For a single text shorter than this, direct tokenization is faster than a word cache lookup.
_DIRECT_CHARS = 20_000

# Latin, Greek and Cyrillic letters, on which all current Unicode tables agree. Each is one or two bytes in UTF-8.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

# This byte never occurs in UTF-8, so no BPE merge crosses it and it can delimit words within one call.
_DIVIDER = b"\xff"
_WORDS_PER_CALL = 32

# The byte-level pre-tokenizer always splits before whitespace that follows a visible character.
_SAFE_CUT = re.compile(r"(?<=[!-~])[ \n]")


def default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_full_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]


@cache
def _byte_alphabet() -> str:
    """Return the byte-level vocabulary's character for each byte. Unprintable bytes map to U+0100 and above."""
    remapped = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(remapped))
        for byte in range(256)
    )


@cache
def _letter_edges() -> tuple[np.ndarray, np.ndarray]:
    """Return two lookup tables: whether a byte pair starts with one of ``_LETTERS``, and whether it ends with one."""
    starts_with_letter, ends_with_letter = np.zeros((2, 256, 256), bool)
    for letter in map(str.encode, _LETTERS):
        starts_with_letter[tuple(letter)] = ends_with_letter.T[tuple(letter[::-1])] = (
            True
        )
    return starts_with_letter, ends_with_letter


def _word_starts(content: bytes) -> np.ndarray:
    """Return a mask of byte offsets, including the end, where the pre-tokenizer splits regardless of wider context.

    These boundaries fall after the last letter of a run, before whitespace that follows a visible character, and
    between a single newline and a letter.
    """
    starts_with_letter, ends_with_letter = _letter_edges()
    codes = np.frombuffer(content + bytes(3), np.uint8)
    idx = np.flatnonzero((codes < 0x80) & ((codes | 0x20) - ord("a") >= 26))[:-2]
    curr, prev = codes[idx], codes[idx - 1]
    follows_visible = (prev > ord(" ")) & (prev <= ord("~"))
    idx = idx[
        ends_with_letter[codes[idx - 2], prev]
        | follows_visible & ((curr == ord(" ")) | (curr == ord("\n")))
    ]
    newlines = idx[codes[idx] == ord("\n")]
    is_start = np.zeros(len(content) + 1, bool)
    is_start[idx] = is_start[
        newlines[starts_with_letter[codes[newlines + 1], codes[newlines + 2]]] + 1
    ] = True
    return is_start


def _to_binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordEncoder:
    """Produces the same ids as a byte-level tokenizer, many times faster, by tokenizing each distinct word once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._divider_id = tokenizer.token_to_id(_byte_alphabet()[ord(_DIVIDER)])
        added_tokens = (
            {}
            if tokenizer.encode_special_tokens
            else tokenizer.get_added_tokens_decoder()
        )
        self._special_ids = {
            token.content: pack_ids([token_id])
            for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.words = self._ids = pa.array([], pa.binary())

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer applies only standard byte-level pre-tokenization and plain BPE merges."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        delimiter = _byte_alphabet()[ord(_DIVIDER)]
        added = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space)
            == (True, False)
            and isinstance(model, BPE)
            and not (
                model.ignore_merges
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                token.special
                and not (token.lstrip or token.rstrip or token.single_word)
                for token in added
            )
            and [token for token in tokenizer.get_vocab() if delimiter in token]
            == [delimiter]
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode texts as one batch. Very long texts and those with special tokens are encoded separately, in parts."""
        short, unbatched = separate_long_texts(texts)
        unbatched |= {
            i: text
            for i, text in enumerate(short)
            if any(token in text for token in self._special_ids)
        }
        encoded = self._encode_together(
            ["" if i in unbatched else text for i, text in enumerate(short)]
        )
        return [
            b"".join(self._encode_parts(unbatched[i])) if i in unbatched else ids
            for i, ids in enumerate(encoded)
        ]

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        for part in self._special.split(text):
            if part in self._special_ids:
                yield self._special_ids[part]
            elif len(part) < _DIRECT_CHARS:
                yield from _encode_full_texts(self._tokenizer, [part])
            else:
                yield from (
                    self._encode_together([section])[0]
                    for section in split_sections(part, _SAFE_CUT)
                )

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        encoded = [text.encode() for text in texts]
        content = b"".join(encoded)
        text_starts = np.cumsum([0, *map(len, encoded)])
        is_start = _word_starts(content)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        # Dictionary indices follow first appearance, so cached words keep their positions.
        indexed = pa.concat_arrays(
            [self.words, _to_binary_array(content, starts)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(indexed.dictionary[len(self.words) :])]
        )
        ids_by_word = ids.take(indexed.indices[len(self.words) :])
        # Frequent words tend to appear early, so cache the earliest ones.
        is_cacheable = pc.less_equal(
            pc.binary_length(indexed.dictionary), _CACHED_BYTES
        )
        self.words, self._ids = (
            values.filter(is_cacheable)[:_CACHED_WORDS]
            for values in (indexed.dictionary, ids)
        )
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts), ids_by_word
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Alphabetic words need no further pre-tokenization and go directly to the BPE model."""
        is_alpha = pc.match_substring_regex(
            words.cast(pa.string()), f"^ ?[{_LETTERS}]+$"
        )
        other_ids = _encode_full_texts(
            self._tokenizer,
            words.filter(pc.invert(is_alpha)).cast(pa.string()).to_pylist(),
        )
        ids = pa.concat_arrays(
            [
                pa.array(other_ids, pa.binary()),
                self._merge(words.filter(is_alpha).to_pylist()),
            ]
        )
        return ids.take(pc.sort_indices(pc.sort_indices(is_alpha)))

    def _merge(self, words: list[bytes]) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        raw_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined = _DIVIDER.join(words[start : start + _WORDS_PER_CALL]) + _DIVIDER
            raw_ids += map(
                attrgetter("id"),
                tokenize(codecs.charmap_decode(joined, "strict", _byte_alphabet())[0]),
            )
        ids = np.array(raw_ids, "<u4")
        sep_idx = np.flatnonzero(ids == self._divider_id)
        return _to_binary_array(
            np.delete(ids, sep_idx),
            ID_BYTES * np.append(0, sep_idx - np.arange(len(sep_idx))),
        )


@lru_cache(maxsize=1)
def text_encoder(
    definition: str, special_as_text: bool = False
) -> Callable[[list[str]], list[bytes]]:
    """Build a function that encodes full texts as packed token ids, given the contents of a tokenizer file.

    No special tokens are added. A special token's string in the input is encoded as its id, matching the tokenizer's
    own behavior. Set ``special_as_text`` to encode it as ordinary text, so documents cannot inject special tokens.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = special_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordEncoder(tokenizer).encode
        if WordEncoder.suits(tokenizer)
        else partial(_encode_full_texts, tokenizer)
    )
