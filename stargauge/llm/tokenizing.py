"""Encode batches of text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stargauge.llm.arrays import lengths_to_offsets, expand_ranges
from stargauge.llm.words import byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_CHUNKS_PER_STRING = 64
_STRINGS_PER_CALL = 256
# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEADS = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_GAP, _IS_MARK, _IS_LETTER = (
    np.frombuffer(byte_class(pattern), bool)
    for pattern in (rb"[ \n]", rb"[.,]", rb"[A-Za-z]")
)
_TEXTS_PER_SCAN = 64
_REMEMBERED_IDS = 4_000_000


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class Encoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens.

    A byte-level tokenizer always starts a token at the space or newline before a word, and at a
    period or comma after a letter. For these tokenizers, texts are split into chunks at those
    boundaries, and the chunks' ids are kept in a bounded cache so that few are tokenised twice.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary)
        self._works_by_chunk = _splits_before_words(config)
        token_to_id = self._tokenizer.get_vocab()
        self.highest_id = max(token_to_id.values())
        self._token_bytes = np.zeros(self.highest_id + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word = ~np.isin(np.arange(256), [*_SPACE_LEADS, *added_lead_bytes])
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for a null text."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self._works_by_chunk:
            yield from (self._encode_all([text.as_py()]) for text in texts)
            return
        chunks, bounds = self._cut(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        ids = self._ids
        starts = self._starts
        counts = self._counts
        for start, end in pairwise(bounds):
            indices = cache_indices[start:end]
            yield ids[expand_ranges(starts[indices], counts[indices])[1]]

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), np.zeros(0, np.uint32)
        self._starts = self._counts = np.zeros(0, np.int64)

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``chunks``, encoding and caching any misses."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_chunks = chunks.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._known) + np.arange(len(new_chunks))
            ids, starts, counts = self._encode_chunks(new_chunks)
            self._starts = np.append(self._starts, starts + len(self._ids))
            self._counts, self._ids = np.append(self._counts, counts), np.append(
                self._ids, ids
            )
            self._known = pa.concat_arrays([self._known, new_chunks])
        return cache_indices

    def _encode_all(self, strings: Sequence[str]) -> np.ndarray:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into zero-copy chunks, returning the chunks and each text's chunk offset."""
        _, offsets, data = texts.buffers()
        text_offsets = np.frombuffer(offsets, np.int32)[texts.offset :][
            : len(texts) + 1
        ]
        raw_bytes = np.frombuffer(data, np.uint8)
        splits = []
        for start, end in pairwise(
            [*text_offsets[:-1:_TEXTS_PER_SCAN], text_offsets[-1]]
        ):
            segment = raw_bytes[start:end]
            pos = np.flatnonzero(segment[1:-1] <= ord(".")) + 1
            starts_word = _IS_GAP[segment[pos]] & self._starts_word[segment[pos + 1]]
            # Exclude matches where the lookahead byte belongs to the next text.
            starts_word &= (
                text_offsets[np.searchsorted(text_offsets, start + pos + 1)]
                != start + pos + 1
            )
            is_split = (
                starts_word | _IS_MARK[segment[pos]] & _IS_LETTER[segment[pos - 1]]
            )
            splits.append((start + pos[is_split]).astype(np.int32))
        splits = np.concatenate(splits)
        indices = np.searchsorted(splits, text_offsets, side="right")
        offsets = np.insert(splits, indices, text_offsets)
        bounds = indices + np.arange(len(text_offsets))
        buffers = [None, pa.py_buffer(offsets), data]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers), bounds

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each chunk's start offset and token count.

        Most chunks start with a space or newline followed by a word. These are concatenated and
        tokenised in batches, and the chunk boundaries are recovered from the token lengths.
        """
        sizes = pc.binary_length(chunks).to_numpy()
        raw_bytes = np.append(
            np.frombuffer(chunks.buffers()[2], np.uint8), np.zeros(2, np.uint8)
        )
        pos = lengths_to_offsets(sizes)[:-1]
        is_joinable = (
            (sizes > 1)
            & _IS_GAP[raw_bytes[pos]]
            & self._starts_word[raw_bytes[pos + 1]]
        )
        joinable = chunks.filter(is_joinable)
        group_offsets = np.append(
            np.arange(0, len(joinable), _CHUNKS_PER_STRING), len(joinable)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(group_offsets, joinable), "")
        ids = self._encode_all(
            joined.to_pylist() + chunks.filter(~is_joinable).to_pylist()
        )
        order = np.argsort(~is_joinable, kind="stable")
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(sizes[order])
        )
        inverse_order = np.argsort(order)
        return ids, bounds[inverse_order], np.diff(bounds)[inverse_order]


def _splits_before_words(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, with one byte per token character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(name) for name in unsupported_options)
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
