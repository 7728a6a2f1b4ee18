"""Obfuscation-resistant toxicity scoring with a string-kernel support vector machine (SVM).

A sentence is scored by its highest-margin letter span, so a single insult counts in a text of any
length. A span is a word or a run across adjacent words, which rejoins split insults and treats a
phrase as one string. Spans are compared by subsequence to tolerate gaps and inserted characters.

Training uses multiple-instance learning (Andrews et al., "Support Vector Machines for
Multiple-Instance Learning", 2002). All sentences of a clean text are labelled clean, and the
highest-scoring sentences of a toxic text are labelled toxic. Each pass fits the SVM to the
highest-margin span of each labelled sentence, then uses it to reselect those sentences and spans.
"""

import random
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import logistic, is_run_start
from stargauge.llm.blocks import Columns, block_column
from stargauge.llm.labelled import labelled_sample
from stargauge.llm.letter_spans import LetterSpans, WordRuns
from stargauge.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)

_TRAINING_PASSES = 4
_CLEAN_SPANS_PER_PASS = 2500
_ERROR_COST = 4.0
_DISGUISES_PER_SPAN = 16
_HARMLESS_MARGIN = -1.0
# Larger blocks contain more duplicate spans, which only need to be scored once.
_BLOCK_BYTES = 4 << 20


class ToxicityModel(NamedTuple):
    """An SVM, plus logistic coefficients for a text's top two margins and an intercept."""

    machine: KernelMachine
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        spans = LetterSpans(texts)
        margins = self.machine.margins_above(spans.distinct, _HARMLESS_MARGIN)
        lower_bounds = _margin_lower_bounds(spans, margins, len(texts))
        spans = spans.with_runs(
            partial(_highest_margin_runs, self.machine, floors=lower_bounds)
        )
        margins = np.append(
            margins, self.machine.margins(spans.distinct[len(margins) :])
        )
        top_margins = _top_two_margins(spans, margins, len(texts))
        return logistic(top_margins @ self.calibration[:2] + self.calibration[2])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    max_bytes: int = 12 << 20,
    n_landmarks: int = 768,
) -> ToxicityModel:
    """Train a model on sentences or documents with a ``label`` in ``labels``, where 1 is toxic.

    Whole texts are sampled up to ``max_rows`` or until ``max_bytes`` is reached, with both limits
    split evenly between the classes. See ``labelled_sample`` for how invalid labels are handled.
    If either class has no text with letters, the model always predicts the smoothed toxic rate.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    sample = (
        sample.withColumn("text", F.make_valid_utf8("text")).toArrow().sort_by("doc_id")
    )
    label = sample["label"].to_numpy()
    weights = sample["n_labelled"].to_numpy() / np.bincount(label)[label]
    return fit_toxicity_model(
        sample["text"].combine_chunks(), label == 1, weights, n_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed from each row's full text.

    Texts that are null or have no letters get the minimum score, and identical texts get the same
    score. Only ``text`` is read, so duplicate rows and null ids need no special handling, and there
    is no shuffle. An existing ``score`` column is overwritten. Empty input returns no rows.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        return {"score": model.scores(block["text"])}

    scored = block_column(
        score_block, "score double", _BLOCK_BYTES, text=F.make_valid_utf8("text")
    )
    return docs.withColumn("score", scored["score"])


def fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, weights: np.ndarray, n_landmarks: int
) -> ToxicityModel:
    """Fit a model to a sample, where ``weights`` is how many labelled texts each row represents."""
    spans = LetterSpans(texts)
    letter_counts = Counter("".join(spans.distinct)).most_common()
    kernel = SubsequenceKernel("".join(letter for letter, _ in letter_counts))
    if len(np.unique(is_toxic[spans.owners])) < 2:
        odds = (weights[is_toxic].sum() + 0.1) / (weights[~is_toxic].sum() + 0.9)
        constant_machine = KernelMachine(kernel, [], np.zeros(0), _HARMLESS_MARGIN)
        return ToxicityModel(constant_machine, np.array([0, 0, np.log(odds)]))

    margins = _initial_margins(spans, is_toxic, kernel)
    spans = _with_recurring_runs(spans, is_toxic)
    margins = np.append(
        margins,
        _smoothed_toxicity_score(*_count_texts(spans, is_toxic))[len(margins) :],
    )
    clean = np.zeros(0, np.int64)
    for _ in range(_TRAINING_PASSES):
        distinct = np.array(spans.distinct, object)
        n_toxic, n_clean = _label_sentences(spans, is_toxic, margins)
        toxic = _top_k_indices(n_toxic, np.flatnonzero(n_toxic), len(n_toxic))
        unseen = np.setdiff1d(np.flatnonzero(n_clean), clean)
        clean = np.append(clean, _top_k_indices(margins, unseen, _CLEAN_SPANS_PER_PASS))
        landmarks = toxic[: n_landmarks // 2]
        landmarks = np.append(
            landmarks, _top_k_indices(margins, clean, n_landmarks - len(landmarks))
        )

        n_variants = np.minimum(n_toxic[toxic] - 1, _DISGUISES_PER_SPAN)
        obfuscated = _obfuscate_strings(
            np.repeat(distinct[toxic], n_variants), kernel.alphabet
        )
        span_weights = [
            n_toxic[toxic],
            [1] * len(obfuscated),
            np.maximum(n_clean[clean], 1),
        ]
        machine = fit_kernel_machine(
            kernel,
            list(distinct[landmarks]),
            [*distinct[toxic], *obfuscated, *distinct[clean]],
            np.repeat([1, -1], [len(toxic) + len(obfuscated), len(clean)]),
            _ERROR_COST * np.concatenate(span_weights),
        )
        spans = spans.with_runs(partial(_highest_margin_runs, machine))
        margins = machine.margins(spans.distinct)
    top_margins = _top_two_margins(spans, margins, len(texts))
    # Add a copy of each text with only its top margin, so that a single insult can be enough.
    examples = np.vstack(
        [top_margins, np.minimum(top_margins, [np.inf, _HARMLESS_MARGIN])]
    )
    return ToxicityModel(
        machine, _calibrate(examples, np.tile(is_toxic, 2), np.tile(weights, 2))
    )


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _argmax_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each group's maximum value, taking the first on ties."""
    group_max = np.full(groups.max(initial=0) + 1, -np.inf)
    np.maximum.at(group_max, groups, values)
    max_indices = np.flatnonzero(values == group_max[groups])
    return max_indices[np.unique(groups[max_indices], return_index=True)[1]]


def _margin_lower_bounds(
    spans: LetterSpans, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return, per text, a lower bound on the margin a new span needs to rank in the top two.

    The bound is the second-highest sentence margin. It falls back to ``_HARMLESS_MARGIN`` if a
    candidate span covers several words, since that span may link sentences.
    """
    candidates = np.flatnonzero((margins > _HARMLESS_MARGIN)[spans.numbers])
    top_spans = candidates[
        _argmax_by_group(
            spans.sentences[candidates], margins[spans.numbers[candidates]]
        )
    ]
    text_ids = spans.owners[top_spans]
    values = margins[spans.numbers[top_spans]]
    values[_argmax_by_group(text_ids, values)] = _HARMLESS_MARGIN
    lower_bounds = np.full(n_texts, _HARMLESS_MARGIN)
    np.maximum.at(lower_bounds, text_ids, values)
    multiword_spans = candidates[spans.firsts[candidates] < spans.lasts[candidates]]
    lower_bounds[spans.owners[multiword_spans]] = _HARMLESS_MARGIN
    return lower_bounds


def _highest_margin_runs(
    machine: KernelMachine, runs: WordRuns, floors: np.ndarray | None = None
) -> np.ndarray:
    """Return the index of each sentence's highest-margin run, if above ``_HARMLESS_MARGIN``.

    Runs that cannot reach their text's lower bound in ``floors`` are pruned before scoring.
    """
    upper_bounds = machine.ceilings(runs.letters, runs.starts, runs.ends)
    lower_bound = _HARMLESS_MARGIN if floors is None else floors[runs.owners]
    candidates = np.flatnonzero(upper_bounds >= lower_bound)
    upper_bounds = upper_bounds[candidates]
    sentence_ids = np.cumsum(is_run_start(runs.sentences[candidates])) - 1
    margins = np.full(len(upper_bounds), _HARMLESS_MARGIN)
    top_by_bound = _argmax_by_group(sentence_ids, upper_bounds)
    margins[top_by_bound] = machine.margins(runs.strings(candidates[top_by_bound]))
    needs_score = (
        upper_bounds
        >= np.maximum(margins[top_by_bound], _HARMLESS_MARGIN)[sentence_ids]
    )
    needs_score[top_by_bound] = False
    margins[needs_score] = machine.margins(runs.strings(candidates[needs_score]))
    top_runs = _argmax_by_group(sentence_ids, margins)
    return candidates[top_runs[margins[top_runs] > _HARMLESS_MARGIN]]


def _with_recurring_runs(spans: LetterSpans, is_toxic: np.ndarray) -> LetterSpans:
    """Add runs that recur in toxic texts, as frequency is the only signal before the first fit."""
    toxic_hashes = [runs.hashes()[is_toxic[runs.owners]] for runs in spans.runs()]
    hashes, counts = np.unique(np.concatenate(toxic_hashes), return_counts=True)
    recurring = pd.Index(hashes[counts > 1])
    return spans.with_runs(lambda runs: recurring.get_indexer(runs.hashes()) >= 0)


def _count_texts(
    spans: LetterSpans, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's document frequency in toxic texts and in all texts."""
    pairs = np.sort(spans.owners << 32 | spans.numbers)
    pairs = pairs[is_run_start(pairs)]
    return np.bincount(pairs & 0xFFFFFFFF, is_toxic[pairs >> 32]), np.bincount(
        pairs & 0xFFFFFFFF
    )


def _smoothed_toxicity_score(n_toxic: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    return n_toxic / (n_texts + 4) - 1


def _initial_margins(
    spans: LetterSpans, is_toxic: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Initialise each span's margin to the top smoothed score of the span or its letter 5-grams."""
    n_toxic, n_texts = _count_texts(spans, is_toxic)
    span_ids, ngrams, _ = kernel._replace(order=5, max_gaps=0).vectors(spans.distinct)
    ngrams = np.cumsum(is_run_start(ngrams)) - 1
    ngram_scores = _smoothed_toxicity_score(
        np.bincount(ngrams, n_toxic[span_ids]), np.bincount(ngrams, n_texts[span_ids])
    )
    span_scores = _smoothed_toxicity_score(n_toxic, n_texts)
    np.maximum.at(span_scores, span_ids, ngram_scores[ngrams])
    return span_scores


def _label_sentences(
    spans: LetterSpans, is_toxic: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the toxic and the clean sentences in which each span has the highest margin.

    In a toxic text, the top-scoring sentence and any others with a positive margin count as toxic.
    """
    top_spans = _argmax_by_group(spans.sentences, margins[spans.numbers])
    span_ids = spans.numbers[top_spans]
    text_ids = spans.owners[top_spans]
    is_candidate = margins[span_ids] > 0
    is_candidate[_argmax_by_group(text_ids, margins[span_ids])] = True
    return (
        np.bincount(
            span_ids[is_toxic[text_ids] & is_candidate], minlength=len(margins)
        ),
        np.bincount(span_ids[~is_toxic[text_ids]], minlength=len(margins)),
    )


def _obfuscate_strings(strings: np.ndarray, alphabet: str) -> list[str]:
    """Insert a random letter into each string so the model learns to tolerate such spellings."""
    rng = random.Random(0)
    insertions = ((string, rng.randint(1, len(string))) for string in strings)
    return [
        string[:pos] + rng.choice(alphabet) + string[pos:] for string, pos in insertions
    ]


def _top_two_margins(
    spans: LetterSpans, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's top two non-overlapping span margins, floored at ``_HARMLESS_MARGIN``."""
    candidates = np.flatnonzero((margins > _HARMLESS_MARGIN)[spans.numbers])
    text_ids = spans.owners[candidates]
    values = margins[spans.numbers[candidates]]
    starts = spans.firsts[candidates]
    ends = spans.lasts[candidates]
    top_margins = np.full((2, n_texts), _HARMLESS_MARGIN)
    for row in top_margins:
        top_spans = _argmax_by_group(text_ids, values)
        row[text_ids[top_spans]] = values[top_spans]
        selected = top_spans[text_ids[top_spans].searchsorted(text_ids)]
        values[(starts <= ends[selected]) & (ends >= starts[selected])] = (
            _HARMLESS_MARGIN
        )
    return top_margins.T


def _calibrate(
    top_margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression, using a Hessian bound so the loss never increases."""
    features = np.column_stack([top_margins, np.ones(len(top_margins))])
    weights = weights / weights.mean()
    l2_penalty = np.array([1.0, 1.0, 0.01])
    inv_hessian_bound = np.linalg.inv(
        features.T * weights @ features / 4 + np.diag(l2_penalty)
    )
    coefficients = np.zeros(3)
    for _ in range(1000):
        errors = weights * (logistic(features @ coefficients) - is_toxic)
        coefficients -= inv_hessian_bound @ (
            errors @ features + l2_penalty * coefficients
        )
    return np.append(np.maximum(coefficients[:2], 0), coefficients[2])
