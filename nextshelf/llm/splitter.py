"""Text normalization and pre-tokenization as defined by a byte-level tokenizer file.

Texts are first split into chunks at guaranteed word boundaries. Most chunks are a single plain word and use a
lookup table. The rest fall back to the tokenizers library, so Unicode handling matches it exactly.
"""

import json
import re
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from nextshelf.llm.batches import get_byte_buffers, to_binaries

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + n): b for n, b in enumerate(_UNPRINTABLE)
}

# Each special token is replaced by a single-character placeholder word, starting at this code point.
FIRST_PLACEHOLDER_CODEPOINT = 256 + len(_UNPRINTABLE)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(33), 0xC2, 0xE1, 0xE2, 0xE3]

_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = f"It's  one, (two)!\n\nThree 45.\tsix\n {_PLAIN_LETTERS}"


class WordSplitter:
    """Splits text into words using a tokenizer file's normalizer, pre-tokenizer and special tokens."""

    def __init__(self, tokenizer_config: dict):
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(tokenizer_config | empty_model_config)
        )
        special_tokens = [
            token["content"] for token in tokenizer_config["added_tokens"]
        ]
        self._stand_ins = {
            token: chr(FIRST_PLACEHOLDER_CODEPOINT + i)
            for i, token in enumerate(special_tokens)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")

        self._is_letter = _byte_mask(ascii_letters.encode())
        self._is_break = _byte_mask(
            set(b" \n,.:;!?") - set("".join(special_tokens).encode())
        )
        self._starts_word = ~_byte_mask(
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
        )
        words = self._words(_PROBE_TEXT)
        if words != [
            w
            for chunk in self.cut(pa.array([_PROBE_TEXT]))[0].to_pylist()
            for w in self._words(chunk)
        ]:
            raise ValueError(
                "not supported in a tokenizer file: words that span spaces or punctuation"
            )

        # Byte-to-code-point lookup table for plain words; 0 marks a leading space that is dropped.
        self._plain = np.zeros(256, np.uint32)
        self._plain[list(f" {_PLAIN_LETTERS}".encode()[-len(words[-1]) :])] = list(
            map(ord, words[-1])
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning all chunks and the index of each text's first chunk.

        Splits occur before a space that precedes a word, on both sides of a newline that precedes a word, and
        before punctuation that follows a letter.
        """
        content, offsets = get_byte_buffers(texts)
        breaks = np.flatnonzero(self._is_break[content[1:-1]]) + 1
        is_space = content[breaks] <= ord(" ")
        is_boundary = np.where(
            is_space,
            self._starts_word[content[breaks + 1]],
            self._is_letter[content[breaks - 1]],
        )
        breaks = breaks[is_boundary & ~np.isin(breaks + 1, offsets, kind="table")]
        splits = np.sort(
            np.concatenate([offsets, breaks, breaks[content[breaks] == ord("\n")] + 1]),
            kind="stable",
        )
        return to_binaries(content, np.diff(splits)).view(
            pa.string()
        ), splits.searchsorted(offsets)

    def split(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points of all words in the vocabulary's alphabet, and each word's length and chunk index."""
        is_plain = pc.match_substring_regex(
            chunks, f"^ ?[{_PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        plain_idx = np.flatnonzero(is_plain)
        fallback_idx = np.flatnonzero(~is_plain)
        content, offsets = get_byte_buffers(chunks.take(plain_idx))
        codepoints = self._plain[content]
        lengths = np.diff(offsets) - (codepoints[offsets[:-1]] == 0)

        words_per_chunk = list(map(self._words, chunks.take(fallback_idx).to_pylist()))
        words = [word for chunk_words in words_per_chunk for word in chunk_words]
        return (
            np.append(
                codepoints[codepoints > 0],
                np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            ),
            np.append(lengths, np.fromiter(map(len, words), np.int64)),
            np.append(
                plain_idx,
                np.repeat(
                    fallback_idx, np.fromiter(map(len, words_per_chunk), np.int64)
                ),
            ),
        )

    def _words(self, text: str) -> list[str]:
        normalizer, words = self._library.normalizer, []
        for part in self._specials.split(text):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                words += [
                    word
                    for word, _ in self._library.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words


def _byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
