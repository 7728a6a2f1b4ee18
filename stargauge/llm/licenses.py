"""Detect license notices with an exact set-similarity join between text blocks and templates.

*Containment* is the fraction of a template's distinct words that appear in a block. The join uses
the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
with words ordered by corpus frequency, so it produces no false negatives.

For each template, a block starts at every occurrence of one of its words. The block width is twice
the template length, rounded up to a power of two. Any notice up to that length, including inserted
words, therefore fits in a single block regardless of its position or line breaks.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    is_run_start,
    segment_sums,
)
from stargauge.llm.blocks import Columns, block_column, map_blocks
from stargauge.llm.documents import with_fields
from stargauge.llm.license_templates import PHRASES, TEMPLATES, Template
from stargauge.llm.words import ALPHANUMERIC, Words

_WORDS_PER_BATCH = 1 << 19
_FINDINGS_SCHEMA = """
    n_words long,
    phrases array<struct<word: long, label: string>>,
    blocks array<struct<start: long, end: long, template: int, label: string, containment: double>>
"""


def _words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, fold_case=True)


def _hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    words = _words(pa.array(texts, pa.string()))
    hashes = words.hashes()
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


def _tokens(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the vocabulary index of each word hash, or -1 if it is out of vocabulary."""
    return pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()


class _PrefixIndex:
    """Prefix index over templates of one block width, stored as token sets sorted rarest first."""

    def __init__(
        self, width: int, templates: Mapping[int, np.ndarray], min_percent: int
    ):
        self._width = width
        self._numbers = np.array(list(templates))
        self._tokens = np.concatenate(list(templates.values()))
        self._sizes = np.array([len(tokens) for tokens in templates.values()])
        self._needed = -(-self._sizes * min_percent // 100)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        # Prefix filter: a block with none of these rarest tokens cannot reach the required overlap.
        template_indices, prefix_indices = expand_ranges(
            self._starts, self._sizes - self._needed + 1
        )
        order = np.argsort(self._tokens[prefix_indices], kind="stable")
        self._prefix_tokens = self._tokens[prefix_indices][order]
        self._prefix_owners = template_indices[order]

    def join(self, words: Words, tokens: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, start word, end word, template id, containment) for each match."""
        blocks = self._blocks_with_a_prefix_token(words, tokens)
        batch_size = max(1, _WORDS_PER_BATCH // self._width)
        for start in range(0, len(blocks), batch_size):
            yield from self._matches(words, tokens, blocks[start : start + batch_size])

    def _matches(
        self, words: Words, tokens: np.ndarray, block_bounds: np.ndarray
    ) -> Iterator[tuple]:
        rows, starts, ends = block_bounds.T
        blocks, positions = expand_ranges(starts, ends - starts)
        in_vocabulary = tokens[positions] >= 0
        block_token_keys = np.unique(
            blocks[in_vocabulary] << 32 | tokens[positions[in_vocabulary]]
        )
        blocks = block_token_keys >> 32
        block_tokens = block_token_keys & 0xFFFFFFFF
        set_sizes = np.bincount(blocks)
        n_remaining = np.cumsum(set_sizes)[blocks] - np.arange(len(block_token_keys))

        posting_starts, posting_ends = (
            self._prefix_tokens.searchsorted(block_tokens, side)
            for side in ("left", "right")
        )
        probes, postings = expand_ranges(posting_starts, posting_ends - posting_starts)
        blocks = blocks[probes]
        templates = self._prefix_owners[postings]
        passes_size_filter = set_sizes[blocks] >= self._needed[templates]
        passes_positional_filter = n_remaining[probes] >= self._needed[templates]
        candidates = np.unique(
            (blocks << 32 | templates)[passes_size_filter & passes_positional_filter]
        )
        blocks = candidates >> 32
        templates = candidates & 0xFFFFFFFF

        pairs, token_indices = expand_ranges(
            self._starts[templates], self._sizes[templates]
        )
        in_block = np.isin(
            blocks[pairs] << 32 | self._tokens[token_indices], block_token_keys
        )
        overlaps = segment_sums(in_block, lengths_to_offsets(self._sizes[templates]))
        anchored_pairs = pairs[
            self._tokens[token_indices] == tokens[starts[blocks[pairs]]]
        ]
        for pair in anchored_pairs[
            overlaps[anchored_pairs] >= self._needed[templates[anchored_pairs]]
        ]:
            block, template = blocks[pair], templates[pair]
            word_range = (
                boundary[block] - words.bounds[rows[block]]
                for boundary in (starts, ends)
            )
            containment = overlaps[pair] / self._sizes[template]
            yield rows[block], *word_range, self._numbers[template], containment

    def _blocks_with_a_prefix_token(
        self, words: Words, tokens: np.ndarray
    ) -> np.ndarray:
        """Return a (text index, start word, end word) row per block passing the prefix filter."""
        starts = np.flatnonzero(np.isin(tokens, self._tokens))
        prefix_positions = starts[np.isin(tokens[starts], self._prefix_tokens)]
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        ends = np.minimum(starts + self._width, words.bounds[rows + 1])
        has_prefix = prefix_positions.searchsorted(
            starts
        ) < prefix_positions.searchsorted(ends)
        return np.column_stack([rows, starts, ends])[has_prefix]


def _rank_by_rarity(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Sort the template vocabulary by ascending corpus frequency. Other words cannot match."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = _tokens(_words(batch["text"]).hashes(), vocabulary)
        counts = np.bincount(tokens[tokens >= 0])
        return {"token": np.arange(len(counts)), "uses": counts}

    counts_df = map_blocks(docs.select("text"), count_tokens, "token int, uses long")
    counts = dict(counts_df.groupBy("token").agg(F.sum("uses")).collect())
    return vocabulary[
        np.argsort([counts.get(n, 0) for n in range(len(vocabulary))], kind="stable")
    ]


def _find_phrase_positions(
    words: Words, hashes: np.ndarray, phrase: np.ndarray
) -> Iterator[tuple]:
    """Yield (text index, start word) for each exact occurrence of ``phrase``."""
    for position in np.flatnonzero(hashes == phrase[0]):
        row = np.searchsorted(words.bounds, position, side="right") - 1
        if np.array_equal(
            hashes[position : words.bounds[row + 1]][: len(phrase)], phrase
        ):
            yield row, position - words.bounds[row]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
) -> DataFrame:
    """Add ``n_words`` and each text's matching ``phrases`` and ``blocks`` as columns to ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    indexed from 0. A phrase match has its first ``word`` index and its ``label``. A block match has
    its ``start`` and ``end``, its ``template`` index and ``label``, and its ``containment``, which
    must be at least ``min_percent`` (inclusive). Only the counts of template words are shuffled.

    Null or empty texts have no words or findings, and templates or phrases without words never
    match. Each row is scanned in full and independently, including duplicates and rows without an
    id. Output columns replace existing columns of the same name. Empty input produces no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    template_hashes = _hash_words([template.text for template in templates])
    vocabulary = _rank_by_rarity(
        docs, np.unique(np.concatenate([np.zeros(0, np.uint64), *template_hashes]))
    )
    templates_by_width: dict[int, dict[int, np.ndarray]] = {}
    for template_id, word_hashes in enumerate(template_hashes):
        if len(word_hashes):
            width = 2 << (len(word_hashes) - 1).bit_length()
            templates_by_width.setdefault(width, {})[template_id] = np.unique(
                _tokens(word_hashes, vocabulary)
            )
    indexes = [
        _PrefixIndex(width, token_sets, min_percent)
        for width, token_sets in templates_by_width.items()
    ]
    hashed_phrases = zip(_hash_words(list(phrases)), phrases.values(), strict=True)
    hashed_phrases = [
        (phrase, label) for phrase, label in hashed_phrases if len(phrase)
    ]
    labels = [template.label for template in templates]

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        hashes = words.hashes()
        tokens = _tokens(hashes, vocabulary)
        phrase_matches = [[] for _ in words.counts]
        block_matches = [[] for _ in words.counts]
        for phrase, label in hashed_phrases:
            for row, position in _find_phrase_positions(words, hashes, phrase):
                phrase_matches[row].append((position, label))
        for index in indexes:
            for row, start, end, template, containment in index.join(words, tokens):
                block_matches[row].append(
                    (start, end, template, labels[template], containment)
                )
        return {
            "n_words": words.counts,
            "phrases": [sorted(matches) for matches in phrase_matches],
            "blocks": [sorted(matches) for matches in block_matches],
        }

    return with_fields(
        docs, block_column(scan_batch, _FINDINGS_SCHEMA, text=F.col("text"))
    )
