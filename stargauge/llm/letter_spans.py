"""Split sentences into short letter spans for comparison by a string kernel."""

import copy
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stargauge.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    mix64,
    segmented_cumsum,
    is_run_start,
)
from stargauge.llm.words import Words

_MAX_SPAN_LENGTH = 20
_MIN_SPELLED_OUT_LENGTH = 3
_WORDS_PER_BATCH = 1 << 13


class WordRuns(NamedTuple):
    """Spans covering consecutive words in a batch of complete sentences.

    Run ``i`` is ``letters[starts[i]:ends[i]]`` and covers words ``firsts[i]`` through ``lasts[i]``.
    Runs of the same words have equal ``hashes()``, which are computed lazily because only training
    needs them.
    """

    letters: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: Callable[[], np.ndarray]
    owners: np.ndarray
    sentences: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def strings(self, selected: np.ndarray) -> list[str]:
        bounds = zip(
            self.starts[selected].tolist(), self.ends[selected].tolist(), strict=True
        )
        return [self.letters[start:end] for start, end in bounds]


class LetterSpans:
    """Letter spans for a batch of texts: each word lowercased, with non-letters removed.

    A run of single letters, such as ``f o o l``, also forms a span. Very long words are split into
    spans with 50% overlap. Occurrence ``i`` has the string ``distinct[numbers[i]]`` and covers
    words ``firsts[i]`` through ``lasts[i]`` in sentence ``sentences[i]`` of text ``owners[i]``.
    Use ``with_runs`` to add multi-word spans.
    """

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts))
        tokens = words.slices(words.starts, words.ends).dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        text_ids = words.owners()
        vocabulary = tokens.dictionary.cast(pa.string())
        letters = pc.replace_substring_regex(vocabulary, r"\PL+", "")

        is_sentence_end = np.asarray(pc.match_substring_regex(vocabulary, r"[.!?]$"))[
            token_ids
        ]
        is_sentence_end |= np.frombuffer(words.data, np.uint8)[words.ends] == ord("\n")
        sentence_ids = np.cumsum(
            is_run_start(text_ids) | np.roll(is_sentence_end, 1), dtype=np.int32
        )

        lengths = pc.utf8_length(letters).to_numpy()[token_ids]
        positions = np.flatnonzero(lengths)
        is_single_letter = lengths[positions] == 1
        run_starts = np.flatnonzero(is_run_start(text_ids[positions], is_single_letter))
        run_lengths = np.diff(run_starts, append=len(positions))
        is_spelled_out = is_single_letter[run_starts] & (
            run_lengths >= _MIN_SPELLED_OUT_LENGTH
        )
        run_starts, run_lengths = (
            run_starts[is_spelled_out],
            run_lengths[is_spelled_out],
        )
        single_letters = letters.take(
            token_ids[positions[expand_ranges(run_starts, run_lengths)[1]]]
        )
        spelled_words = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(run_lengths), single_letters),
            "",
        )

        strings = pa.concat_arrays([letters, spelled_words])
        token_ids = np.append(
            token_ids, len(letters) + np.arange(len(spelled_words), dtype=np.int32)
        )
        self.distinct, span_ids, span_counts = _split_long_strings(strings)
        occurrences, span_indices = expand_ranges(
            lengths_to_offsets(span_counts)[token_ids], span_counts[token_ids]
        )
        self.numbers = span_ids[span_indices]
        all_positions = np.arange(len(text_ids), dtype=np.int32)
        self.firsts, self.lasts = (
            np.append(all_positions, positions[boundary].astype(np.int32))[occurrences]
            for boundary in (run_starts, run_starts + run_lengths - 1)
        )
        self.owners, self.sentences = text_ids[self.firsts], sentence_ids[self.firsts]
        self._n_unjoined = len(occurrences)
        self._letters = letters
        self._words = np.array(
            [
                token_ids[positions],
                text_ids[positions],
                sentence_ids[positions],
                positions,
            ],
            "i4",
        )

    def runs(self) -> Iterator[WordRuns]:
        """Yield batched runs from each word to later ones in its sentence, up to the span limit."""
        sentence_starts = np.flatnonzero(is_run_start(self._words[2]))
        batch_starts = sentence_starts[
            is_run_start(sentence_starts // _WORDS_PER_BATCH)
        ]
        for start, end in pairwise([*batch_starts, self._words.shape[1]]):
            token_ids, text_ids, sentence_ids, positions = self._words[:, start:end]
            words = self._letters.take(token_ids)
            offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
            max_ends = offsets[:-1] + _MAX_SPAN_LENGTH
            next_indices = np.arange(1, len(offsets))
            stop_indices = sentence_ids.searchsorted(sentence_ids, "right").clip(
                0, offsets.searchsorted(max_ends)
            )
            first_indices, last_indices = expand_ranges(
                next_indices, stop_indices - next_indices
            )
            yield WordRuns(
                pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
                    0
                ].as_py(),
                offsets[first_indices],
                np.minimum(offsets[last_indices + 1], max_ends[first_indices]),
                partial(self._run_hashes, token_ids, first_indices, last_indices),
                text_ids[first_indices],
                sentence_ids[first_indices],
                positions[first_indices],
                positions[last_indices],
            )

    @cached_property
    def _spellings(self) -> np.ndarray:
        return self._letters.dictionary_encode().indices.to_numpy().astype(np.uint64)

    def _run_hashes(
        self, token_ids: np.ndarray, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        word_hashes = mix64(self._spellings[token_ids] + np.uint64(1))
        positional_hashes = mix64(
            word_hashes[last_indices] + (last_indices - first_indices).view(np.uint64)
        )
        return word_hashes[first_indices] + segmented_cumsum(
            positional_hashes, is_run_start(first_indices)
        )

    def with_runs(self, select_runs: Callable[[WordRuns], np.ndarray]) -> Self:
        """Return a copy with the selected runs replacing earlier ones, preserving span ids."""
        attrs = ("numbers", "owners", "sentences", "firsts", "lasts")
        parts = [[getattr(self, attr)[: self._n_unjoined] for attr in attrs]]
        span_to_id = {span: span_id for span_id, span in enumerate(self.distinct)}
        for runs in self.runs():
            selected = select_runs(runs)
            span_ids = [
                span_to_id.setdefault(span, len(span_to_id))
                for span in runs.strings(selected)
            ]
            other_columns = (getattr(runs, attr)[selected] for attr in attrs[1:])
            parts.append([np.array(span_ids, np.int32), *other_columns])
        result = copy.copy(self)
        result.distinct = list(span_to_id)
        for attr, *columns in zip(attrs, *parts, strict=True):
            setattr(result, attr, np.concatenate(columns))
        return result


def _split_long_strings(strings: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split strings and return the distinct spans, each span's id and the span count per string."""
    stride = _MAX_SPAN_LENGTH // 2
    lengths = pc.utf8_length(strings).to_numpy()
    span_counts = np.maximum((lengths - 1) // stride, lengths > 0)
    string_indices, span_indices = expand_ranges(0, span_counts)
    spans = strings.to_numpy(zero_copy_only=False)[string_indices]
    long_indices = np.flatnonzero(lengths[string_indices] > _MAX_SPAN_LENGTH)
    slices = zip(
        spans[long_indices], (span_indices[long_indices] * stride).tolist(), strict=True
    )
    spans[long_indices] = [
        string[start : start + _MAX_SPAN_LENGTH] for string, start in slices
    ]
    spans = pa.array(spans.tolist(), pa.string()).dictionary_encode()
    distinct_spans = spans.dictionary.to_numpy(zero_copy_only=False).tolist()
    return distinct_spans, spans.indices.to_numpy(), span_counts
