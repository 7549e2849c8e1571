"""Byte-level BPE encoding and decoding for vocabularies in the `tokenizers` library's JSON format.

`splitter` splits texts into words, and `merges` applies the BPE merges once per distinct word in a task.
No shuffle is required.

Token ids are serialized as binary values of little-endian uint32, the format that training code reads.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from nextshelf.llm.batches import (
    batch_udf,
    get_byte_buffers,
    sizes_to_offsets,
    parent_indices,
    to_binaries,
    to_struct,
)
from nextshelf.llm.merges import MergeTable
from nextshelf.llm.splitter import (
    CHAR_TO_BYTE,
    FIRST_PLACEHOLDER_CODEPOINT,
    WordSplitter,
)
from nextshelf.sources.folders import Folder

TOKEN_ID_DTYPE = np.dtype("<u4")

# Maximum number of distinct chunks merged per batch and cached between text slices, respectively.
_MERGED_CHUNKS = 8192
_KNOWN_CHUNKS = 400_000


class Vocabulary:
    """Serializable tokenizer for use in tasks. Ignores the tokenizer file's truncation, padding and template."""

    def __init__(self, definition: dict):
        _validate_tokenizer_definition(definition)
        model = definition["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: name for name, token_id in (ids | special_tokens).items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            {(ids[a], ids[b]): ids[a + b] for a, b in pairs}, max(id_to_token) + 1
        )
        self.splitter = WordSplitter(definition)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

        # Token ids indexed by code point: column 0 for a character within a word, column 1 for a word-final one.
        self._symbols = np.zeros(
            (FIRST_PLACEHOLDER_CODEPOINT + len(special_tokens), 2), np.int64
        )
        self._symbols[list(map(ord, CHAR_TO_BYTE))] = [
            (ids[char], ids[char + suffix]) for char in CHAR_TO_BYTE
        ]
        self._symbols[FIRST_PLACEHOLDER_CODEPOINT:, 1] = list(special_tokens.values())

        self._separator = b"" if definition["decoder"] else b" "
        to_bytes = _token_to_bytes if definition["decoder"] else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(self.merges.size)
            ]
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a tokenizer file from any file system accessible to the Spark session."""
        folder, _, name = path.rpartition("/")
        return cls(json.loads(Folder(spark, folder or ".").read_text(name)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        chunks, chunk_offsets = self.splitter.cut(texts)
        num_cached = len(self._known)
        chunks = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        starts = range(num_cached, len(chunks.dictionary), _MERGED_CHUNKS)
        new_ids = (
            self._encode_chunks(chunks.dictionary.slice(start, _MERGED_CHUNKS))
            for start in starts
        )
        encoded = pa.concat_arrays([self._known_ids, *new_ids])
        self._known, self._known_ids = (
            chunks.dictionary[:_KNOWN_CHUNKS],
            encoded[:_KNOWN_CHUNKS],
        )
        ids = encoded.take(chunks.indices[num_cached:])
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[chunk_offsets])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode the token ids and per-text counts returned by `encode` into texts."""
        tokens = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), self._spellings.take(ids)
        )
        texts = pc.binary_join(tokens, self._separator).to_numpy(zero_copy_only=False)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        codepoints, word_lengths, chunk_idx = self.splitter.split(chunks)
        is_word_end = np.zeros(len(codepoints), np.intp)
        is_word_end[np.cumsum(word_lengths) - 1] = 1
        tokens, word_idx = self.merges.encode(
            self._symbols[codepoints, is_word_end], parent_indices(word_lengths)
        )
        tokens = tokens[np.argsort(chunk_idx[word_idx], kind="stable")].astype(
            TOKEN_ID_DTYPE
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(chunk_idx[word_idx], minlength=len(chunks))),
            tokens,
        )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, including special tokens. Null or empty text yields no ids."""
    return batch_udf(lambda texts: to_binaries(*vocabulary.encode(texts)), "binary")(
        text
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null decodes to an empty string.

    Invalid UTF-8 is replaced with U+FFFD. If the tokenizer file has no decoder, token strings are joined with spaces.
    """

    def decode_batch(binaries: pa.Array) -> pa.Array:
        data, offsets = get_byte_buffers(binaries)
        return vocabulary.decode(
            data.view(TOKEN_ID_DTYPE), np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        )

    return batch_udf(decode_batch, "string")(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of `ids` and `decoded`."""

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids, sizes = vocabulary.encode(texts)
        return to_struct(
            ids=to_binaries(ids, sizes), decoded=vocabulary.decode(ids, sizes)
        )

    return batch_udf(round_trip_batch, "ids binary, decoded string")(text)


def _token_to_bytes(name: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, name))
        if set(name) <= CHAR_TO_BYTE.keys()
        else name.encode()
    )


def _validate_tokenizer_definition(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in definition["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        ):
            unsupported.append(f"the matching rules of {token['content']}")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if model.get("type") != "BPE" or not CHAR_TO_BYTE.keys() <= model["vocab"].keys():
        unsupported.append("any model but byte-level BPE")
    if unsupported:
        raise ValueError(f"not supported in a tokenizer file: {', '.join(unsupported)}")
