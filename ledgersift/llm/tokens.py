"""Batch encoding of texts to token IDs, using a ``tokenizers`` file.

A corpus consists mostly of repeated words. A byte-level tokenizer never merges across certain
boundaries, so texts are split there and each distinct fragment is encoded once. The IDs are
identical to those from encoding the full text. Other tokenizer types receive unsplit texts.
"""

import json
from array import array
from functools import lru_cache, partial
from itertools import pairwise
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker size limit for the cache of fragments and their token IDs (about a million words).
_CACHE_BYTES = 40 * 2**20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Encodes texts without adding special tokens, padding or truncating."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cut_between, self._cut_before = _build_safe_split_masks(
            json.loads(definition)
        )
        self._known = self._encoded(pa.array([], pa.large_binary()))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token IDs for each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1 : len(data)] = self._cut_between[byte_pairs]
        is_split[: len(byte_pairs)] |= self._cut_before[byte_pairs]
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        _, id_offsets, id_data = (
            self._ids_of(fragments.dictionary).take(fragments.indices).buffers()
        )
        starts = np.frombuffer(id_offsets, np.int64, len(splits))[
            np.searchsorted(splits, text_offsets)
        ]
        return [id_data[start:stop].to_pybytes() for start, stop in pairwise(starts)]

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token IDs for distinct fragments, encoding only cache misses."""
        fragment_indices = pc.index_in(self._known["fragment"], fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices.drop_null()] = pc.indices_nonzero(
            fragment_indices.is_valid()
        )
        new_entries = self._encoded(fragments.filter(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(new_entries)
        )
        self._known = pa.concat_batches([self._known, new_entries])
        ids = self._known["ids"].take(cache_indices)
        # Frequent fragments tend to be cached first, so evict the newest entries.
        while self._known.nbytes > _CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
        return ids

    def _encoded(self, fragments: pa.Array) -> pa.RecordBatch:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        texts = fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = [array("I", encode(text).ids).tobytes() for text in texts]
        return pa.record_batch(
            {"fragment": fragments, "ids": pa.array(ids, pa.large_binary())}
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return an encoder shared by a Python worker's tasks, so they reuse its fragment cache."""
    return Encoder(definition)


def _build_safe_split_masks(definition: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks indexed by byte pair: safe to split between the bytes, and before them."""
    between, before = np.zeros((2, 256, 256), bool)
    if _uses_byte_level_pretokenizer(definition):
        between[
            np.ix_(list((ascii_letters + digits + punctuation).encode()), list(b" \n"))
        ] = True
        between[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
        before[ord(" "), ord("!") :] = True
        before[ord(" "), list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        for token in definition["added_tokens"]:
            token_bytes = list(token["content"].encode())
            between[token_bytes[:-1], token_bytes[1:]] = before[
                ord(" "), token_bytes[0]
            ] = False
    return between.ravel(), before.ravel()


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer splits unmodified text with the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    depends_on_context = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not depends_on_context
    )
