"""Tokenize texts with a ``tokenizers`` file and split the token ids into chunks that fit a sequence.

Most words in a corpus are repeats. If a tokenizer never merges across word boundaries, texts are split at those
boundaries and only fragments missing from a bounded cache are tokenized. The ids and offsets match those from
tokenizing the full text. Tokenizers that do merge across word boundaries receive full texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    is_space,
    parent_indices,
    chunk_slices,
)

# The cache is cleared when its fragments and tokens exceed the byte limit.
_CACHE_BYTES, _CACHE_SLOTS = 48 << 20, 1 << 22
_BYTES_PER_CALL = 1 << 12

# Punctuation that is split from the preceding word, so the word is cached only once.
_PUNCTUATION = b".,;:!?#$%&*"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_BYTES = np.arange(256)
_SPACE = is_space(_BYTES)
_MARK = np.isin(_BYTES, list(_PUNCTUATION))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_IS_UNICODE_SPACE_BYTE = np.isin(_BYTES, _UNICODE_SPACE_BYTES)

# A UTF-8 word of letters up to U+00FF, with optional leading whitespace. No other character can combine with it.
_PLAIN_WORD_PATTERN = r"^[\t-\r ]*(?:[A-Za-z]|\xC3[\x80-\xBF])+$"

# Covers every kind of boundary at which texts are split.
_PROBE_TEXT = "It's one of the  12 cafés é à\nin town.\n\nWell,\r\n\tsaid;x:y!z?a#b$c%d&e*f ... (no) \n "


class Tokens(NamedTuple):
    """Token ids for a batch of texts as a ragged array, with character offsets if requested."""

    bounds: np.ndarray
    ids: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


class Pieces(NamedTuple):
    """Document chunks: each chunk's source row, index within its document and length, plus the flattened token ids."""

    rows: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a file in ``folder`` (default ``$TOKENIZER_DIR``). Executors need it at the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder_for(path: str, with_offsets: bool = False) -> Encoder:
    """Return the per-process encoder. Python workers are reused, so its cache persists across tasks."""
    # Each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path), with_offsets)


class _Cache:
    """Memoizes a function of binary values, using batched lookups and storing no per-entry Python objects."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._function = func
        self._clear()

    def get(self, keys: pa.Array) -> pa.Array:
        slots = (
            np.fromiter(
                map(hash, keys.to_numpy(zero_copy_only=False)), np.int64, len(keys)
            )
            % _CACHE_SLOTS
        )
        indices = self._places[slots]
        is_miss = pc.not_equal(self._keys.take(indices), keys).to_numpy(
            zero_copy_only=False
        )
        missing_keys = keys.filter(is_miss)
        self._values = pa.concat_arrays([self._values, self._function(missing_keys)])
        indices[is_miss] = self._places[slots[is_miss]] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        values = self._values.take(indices)
        if self._keys.nbytes + self._values.nbytes > _CACHE_BYTES:
            self._clear()
        return values

    def _clear(self) -> None:
        self._places, self._keys = np.zeros(_CACHE_SLOTS, np.int32), pa.array(
            [b""], pa.large_binary()
        )
        self._values = self._function(self._keys)


class Encoder:
    """Encodes full texts without adding special tokens, truncating or padding. Null texts are treated as empty."""

    def __init__(self, tokenizer: Tokenizer, with_offsets: bool = False):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._with_offsets = with_offsets
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = _Cache(self._pack)
        self.by_word = self._respects_word_ends()
        self._folds = (
            self.by_word and not with_offsets and self._ignores_case_and_space()
        )

    def encode(self, texts: pa.Array) -> Tokens:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _word_end_mask(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        byte_offsets = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, byte_offsets).dictionary_encode()
        distinct = fragments.dictionary
        indices = fragments.indices
        if self._folds:
            distinct = _normalize_fragments(distinct).dictionary_encode()
            distinct, indices = distinct.dictionary, distinct.indices.take(indices)
        packed, packed_offsets = flatten_bytes(self._cache.get(distinct).take(indices))

        num_fields = 3 if self._with_offsets else 1
        tokens = packed.view(np.int32).reshape(-1, num_fields)
        token_offsets = packed_offsets // (4 * num_fields)
        first_fragments = np.searchsorted(byte_offsets, text_offsets)
        if not self._with_offsets:
            return Tokens(token_offsets[first_fragments], tokens[:, 0])
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
        )
        fragment_starts = (
            char_offsets[:-1]
            - char_offsets[first_fragments][parent_indices(first_fragments)]
        )
        shifts = np.repeat(fragment_starts.astype(np.int32), np.diff(token_offsets))
        return Tokens(
            token_offsets[first_fragments],
            tokens[:, 0],
            tokens[:, 1] + shifts,
            tokens[:, 2] + shifts,
        )

    def pieces(self, texts: pa.Array, max_tokens: int, eos_id: int) -> Pieces:
        """Tokenize each text, append ``eos_id``, and split the result into chunks of at most ``max_tokens``."""
        tokens = self.encode(texts)
        token_counts = np.diff(tokens.bounds) + 1
        chunk_offsets = lengths_to_offsets(-(-token_counts // max_tokens))
        rows = parent_indices(chunk_offsets)
        chunk_indices = np.arange(len(rows)) - chunk_offsets[rows]
        lengths = np.minimum(
            token_counts[rows] - chunk_indices * max_tokens, max_tokens
        )
        return Pieces(
            rows,
            chunk_indices,
            lengths,
            np.insert(tokens.ids, tokens.bounds[1:], eos_id),
        )

    def _pack(self, fragments: pa.Array) -> pa.Array:
        """Tokenize each fragment into packed int32 values: each token's id, then its start and end if requested."""
        texts = [
            fragment.decode(errors="replace")
            for fragment in fragments.to_numpy(zero_copy_only=False)
        ]
        encode = (
            self._tokenizer.encode_batch
            if self._with_offsets
            else self._tokenizer.encode_batch_fast
        )
        counts, ids, offsets = [], [], []
        for batch_slice in chunk_slices(
            pc.binary_length(fragments).to_numpy(), _BYTES_PER_CALL
        ):
            for encoding in encode(texts[batch_slice], add_special_tokens=False):
                counts.append(len(encoding))
                ids += encoding.ids
                if self._with_offsets:
                    offsets += chain.from_iterable(encoding.offsets)
        fields = np.array(
            [ids, offsets[::2], offsets[1::2]] if self._with_offsets else [ids],
            np.int32,
        )
        return to_binary_array(
            fields.T.ravel(),
            lengths_to_offsets(np.array(counts, np.int64)) * len(fields),
        )

    def _respects_word_ends(self) -> bool:
        """Return whether splitting the probe text at word boundaries preserves its word count and token ids."""
        probe = " ".join([_PROBE_TEXT, *self._added, "."])
        data = np.frombuffer(probe.encode(), np.uint8)
        fragments = [
            part.tobytes().decode()
            for part in np.split(data, np.flatnonzero(_word_end_mask(data)))
        ]
        full_encoding, *parts = self._tokenizer.encode_batch(
            [probe, *fragments], add_special_tokens=False
        )
        same_word_count = len(set(full_encoding.word_ids)) == sum(
            len(set(part.word_ids)) for part in parts
        )
        return same_word_count and full_encoding.ids == [
            token for part in parts for token in part.ids
        ]

    def _ignores_case_and_space(self) -> bool:
        """Return whether ASCII case and leading whitespace are ignored, so word variants can share a cache entry."""
        variants = [f"{space}{ascii_uppercase}é" for space in whitespace] + [
            f"{ascii_lowercase}é"
        ]
        encodings = self._tokenizer.encode_batch(variants, add_special_tokens=False)
        no_added_token_conflicts = not any(
            content.strip().isalpha() or content.isspace() for content in self._added
        )
        return (
            no_added_token_conflicts
            and len({tuple(encoding.ids) for encoding in encodings}) == 1
        )


def _normalize_fragments(fragments: pa.Array) -> pa.Array:
    """Strip leading whitespace and lowercase A-Z in plain words, leaving other fragments unchanged."""
    normalized = pc.ascii_lower(
        pc.ascii_ltrim_whitespace(fragments.view(pa.large_string()))
    ).view(pa.large_binary())
    return pc.if_else(
        pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN), normalized, fragments
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking where whitespace begins or punctuation follows a letter."""
    positions = np.flatnonzero((_SPACE | _MARK)[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    follows_word = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~_IS_UNICODE_SPACE_BYTE[data[positions - 2]]
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[positions] = np.where(
        _SPACE[data[positions]], follows_word, _IS_LETTER[prev_bytes]
    )
    return is_word_end
