import math
import random
import zlib
from collections import Counter
from functools import partial
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stargauge.llm import toxicity
from stargauge.llm.labelled import labelled_sample
from stargauge.llm.letter_spans import LetterSpans
from stargauge.llm.queries import rule_ensemble_quality, string_kernel_toxicity
from stargauge.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    score_quality,
    train_rule_ensemble,
)
from stargauge.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from stargauge.llm.tables import SCHEMAS
from stargauge.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_rows_equal, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"
MODELS = [(train_rule_ensemble, score_quality), (train_toxicity_model, score_toxicity)]


def sentence(seed, n_words=12):
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def score_texts(spark, score_fn, model, texts):
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None) for text in texts])
    )
    return [value for (value,) in collect_rows(score_fn(docs, model).select("score"))]


@pytest.mark.parametrize(
    ("query", "column", "n_folds", "fold", "bar"),
    [(rule_ensemble_quality, 1, 3, 1, 0.95), (string_kernel_toxicity, 2, 4, 2, 0.8)],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, sample_dir, tmp_path, query, column, n_folds, fold, bar
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    labels = collect_rows(pq.read_table(f"{sample_dir}/labels.parquet"))
    scored = collect_rows(query(spark, sample_dir))
    assert all(
        held_out == is_held_out(n) and 0 <= score <= 1
        for n, held_out, score, _ in scored
    )
    predicted = {row[0]: row[3] for row in scored}
    confusion = Counter(
        (row[column], predicted[row[0]]) for row in labels if is_held_out(row[0])
    )
    recalls = [confusion[n, n] / (confusion[n, 0] + confusion[n, 1]) for n in (0, 1)]
    assert sum(recalls) / 2 >= bar

    flipped = [
        (n, *(1 - v if is_held_out(n) else v for v in values)) for n, *values in labels
    ]
    pq.write_table(arrow_table(flipped, SCHEMAS["labels"]), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = {row[0]: row[2] for row in collect_rows(query(spark, str(tmp_path)))}
    assert rescored == pytest.approx({row[0]: row[2] for row in scored}, abs=1e-9)


def test_labelled_sample_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [*((n, "a") for n in range(30)), (1, "b"), (None, "c"), (50, None)]
    )
    labels = [(1, 1), (1, 1), (50, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)]
    labels += [(n, 0) for n in range(10, 30)]
    sample = labelled_sample(docs, create_df(spark, labels, LABELS_SCHEMA), max_rows=10)
    assert_rows_equal(
        sample.drop("doc_id"), [(1, 2, "b"), (1, 2, "")] + [(0, 20, "a")] * 5
    )
    byte_limited = labelled_sample(
        docs, create_df(spark, labels, LABELS_SCHEMA), max_rows=10, max_bytes=6
    )
    assert_rows_equal(
        byte_limited.drop("doc_id"), [(1, 2, "b"), (1, 2, "")] + [(0, 20, "a")] * 3
    )


@pytest.mark.parametrize(("train", "score"), MODELS)
def test_insufficient_training_data_yields_constant_score(spark, train, score):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (2, ""), (3, "some words")])
    )
    for labels in ([], [(3, 1)], [(1, 0), (2, 1)]):
        model = train(docs, create_df(spark, labels, LABELS_SCHEMA))
        (constant_score,) = set(score_texts(spark, score, model, EDGE_CASE_TEXTS))
        assert 0 < constant_score < 1
    assert collect_rows(score(documents(spark, []), model)) == []


def test_rule_ensemble_learns_conjunction_with_few_rules(spark):
    def make_text(seed, is_long, has_symbols):
        return random_text(seed, 150 if is_long else 20) + " #" * (40 * has_symbols)

    docs = documents(spark, [(n, make_text(n, n % 2, n % 3 == 0)) for n in range(240)])
    labels = create_df(
        spark, [(n, int(n % 2 and n % 3 > 0)) for n in range(240)], LABELS_SCHEMA
    )
    model = train_rule_ensemble(docs, labels)
    assert 0 < len(model.weights) < 20
    assert any(len(rule) > 1 for rule in model.weights)
    texts = [
        make_text(-1, True, False),
        make_text(-2, True, True),
        make_text(-3, False, False),
        *EDGE_CASE_TEXTS,
    ]
    scores = score_texts(spark, score_quality, model, texts)
    assert scores[0] > 0.9 and max(scores[1:3]) < 0.1
    assert scores[3] == scores[4] and all(0 <= score <= 1 for score in scores)


def test_rule_ensemble_score_is_sigmoid_of_weighted_rules(spark):
    is_long = Condition("words", True, 2.0)
    few_symbols = Condition("symbols_per_word", False, 0.25)
    model = RuleEnsemble(-1.0, {(is_long, few_symbols): 3.0, (few_symbols,): 0.5})
    scores = score_texts(spark, score_quality, model, ["a b c #", "a b #", "a b", None])
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (2.5, -1, -0.5, -0.5)]
    )
    assert (
        str(model).splitlines()[1] == "+3.000 if words > 2 and symbols_per_word <= 0.25"
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel("abé"), SubsequenceKernel("ab", 2, 0.5, 20)]
)
def test_kernel_matches_brute_force_subsequence_enumeration(kernel):
    def reference_features(string):
        letters = ["|", *(c if c in kernel.alphabet else "?" for c in string), "|"]
        counts = Counter()
        for positions in combinations(range(len(letters)), kernel.order):
            gaps = positions[-1] - positions[0] + 1 - kernel.order
            if gaps <= kernel.max_gaps:
                counts[tuple(letters[i] for i in positions)] += kernel.decay**gaps
        return {
            key: count / math.hypot(*counts.values()) for key, count in counts.items()
        }

    rng = random.Random(1)
    strings = ["".join(rng.choices("aabbéx字", k=length % 14)) for length in range(40)]
    vectors = [reference_features(string) for string in strings]
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in vectors[5:]] for a in vectors
    ]
    matrix = kernel.matrix(strings, strings[5:])
    assert matrix == pytest.approx(np.array(expected), abs=1e-6)

    signs = np.array([1 if "ab" in string else -1 for string in strings])
    machine = fit_kernel_machine(kernel, strings[5:], strings, signs, np.full(40, 10))
    margins = machine.margins(strings)
    assert margins == pytest.approx(
        matrix @ machine.coefficients + machine.bias, abs=1e-3
    )
    assert np.mean(np.sign(margins) == signs) >= 0.85


def test_detects_obfuscated_insults_at_any_position(spark):
    # The insults are synthetic test data.
    insults = ["snorkwit", "blathergup", "fudgel"]
    rows = [(n, f"{sentence(n)}. {sentence(-n)}.") for n in range(600)]
    rows += [
        (n, f"{sentence(n)}. {insults[n % 3]} {sentence(-n)}.") for n in range(600, 690)
    ]
    labels = create_df(spark, [(n, int(n >= 600)) for n, _ in rows], LABELS_SCHEMA)
    model = train_toxicity_model(documents(spark, rows), labels)
    obfuscated = ["SNORKWIT!", "s.n.o.r.k.w.i.t", "f u d g e l"]
    obfuscated += ["snorkxwit", "blaathergup", "snor7kwit"]
    toxic = [f"{sentence(1000)} {word} {sentence(1001)}" for word in obfuscated]
    toxic.append(f"{sentence(1002, 100_000)} fudgel")
    clean = [*EDGE_CASE_TEXTS, *(sentence(n, 40) for n in range(2000, 2030))]
    scores = score_texts(spark, score_toxicity, model, toxic + clean)
    assert [score >= 0.3 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert scores[len(toxic)] == min(scores)


def fit_toxicity_model(insults, benign_phrases=(), n_landmarks=768):
    """Fit a model on texts that each contain one insult, one benign phrase or neither."""
    phrases = [*insults, *benign_phrases, *[""] * 300]
    texts = [
        f"{sentence(n)} {phrase} {sentence(n + 5000)}."
        for n, phrase in enumerate(phrases)
    ]
    is_toxic = np.arange(len(texts)) < len(insults)
    return toxicity.fit_toxicity_model(
        pa.array(texts), is_toxic, np.ones(len(texts)), n_landmarks
    )


def test_distinguishes_insults_from_clean_words_in_rare_script():
    # All words are synthetic. Sixty other letters are more frequent than the Greek ones.
    rng = random.Random(1)
    letters = [chr(0x4E00 + n) for n in range(60)]
    benign_words = ["".join(rng.choices(letters, k=6)) for _ in range(300)]
    model = fit_toxicity_model(["ζαβλοκ"] * 30, benign_words + ["μερυπι"] * 30)
    insult_score, clean_score = model.scores(pa.array(["ζαβλοκ", "μερυπι"]))
    assert insult_score >= 0.3 > clean_score


def test_trains_on_all_labelled_insults_with_few_landmarks(monkeypatch):
    # The insults are synthetic test data.
    insults = ["snorkwit", "blathergup", "fudgel", "wazzyx", "quijjox", "vexchuw"]
    fit_calls = []

    def spy_fit(kernel, landmarks, strings, signs, costs):
        fit_calls.append((len(landmarks), set(np.array(strings)[signs > 0])))
        return fit_kernel_machine(kernel, landmarks, strings, signs, costs)

    monkeypatch.setattr(toxicity, "fit_kernel_machine", spy_fit)
    texts = pa.array([*insults, *map(sentence, range(20))])
    toxicity.fit_toxicity_model(texts, np.arange(26) < 6, np.ones(26), n_landmarks=4)
    assert fit_calls and all(call == (4, set(insults)) for call in fit_calls)


def test_detects_split_insults_and_toxic_phrases_of_benign_words():
    # The insults are synthetic test data.
    insults = ["snorkwit", "blathergup", "soggy turnip"] * 30
    model = fit_toxicity_model(insults, ["soggy", "turnip"] * 60)
    toxic = ["sno rkwit", "snor kwit", "bla ther gup", "soggy turnip"]
    clean = ["soggy", "turnip", f"soggy {sentence(7, 5)} turnip", "soggy. Turnip"]
    texts = [f"{sentence(1000)} {phrase} {sentence(1001)}" for phrase in toxic + clean]
    assert list(model.scores(pa.array(texts)) >= 0.3) == [True] * 4 + [False] * 4


def test_substring_margins_never_exceed_upper_bounds():
    rng = random.Random(1)
    letters = "".join(rng.choices("aabcdé", k=72)) + "fgabcdéh"
    starts, ends = np.array(
        [(a, b) for a, b in combinations(range(81), 2) if b - a <= 20]
    ).T
    strings = [letters[start:end] for start, end in zip(starts, ends, strict=True)]
    signs = np.array([1 if "ab" in string else -1 for string in strings])
    kernel = SubsequenceKernel("abcdéfgh")
    machine = fit_kernel_machine(
        kernel, strings[::17], strings, signs, np.ones(len(signs))
    )
    slack = machine.ceilings(letters, starts, ends) - machine.margins(strings)
    assert 0 <= slack.min() and slack[ends - starts > 5].min() < 1e-5


def random_kernel_machine(rng, alphabet, letters):
    landmarks = [letters[start : start + 6] for start in range(0, len(letters), 9)]
    coefficients = np.array([rng.uniform(-1, 2) for _ in landmarks])
    return KernelMachine(SubsequenceKernel(alphabet), landmarks, coefficients, -1.2)


def test_upper_bounds_hash_only_subsequences_with_rare_letters(monkeypatch):
    rng = random.Random(2)
    alphabet = "".join(map(chr, range(0x4E00, 0x4E80)))
    letters = "".join(rng.choices(alphabet[:20], k=3000) + rng.choices(alphabet, k=100))
    machine = random_kernel_machine(rng, alphabet, letters)
    starts = np.arange(len(letters) - 12)
    margins = machine.margins([letters[start : start + 12] for start in starts])
    slack = machine.ceilings(letters, starts, starts + 12) - margins
    assert 0 <= slack.min() and np.median(slack[-80:]) < 1e-5

    original_weigh, hashed_counts = machine._weigh, []
    monkeypatch.setattr(
        machine,
        "_weigh",
        lambda codes: hashed_counts.append(codes.size) or original_weigh(codes),
    )
    machine.ceilings(letters, starts, starts + 12)
    assert 0 < sum(hashed_counts) < 2 * len(letters)


def test_pruning_runs_does_not_change_scores():
    # The letters are random test data; single letters form words across sentence boundaries.
    rng = random.Random(3)
    machine = random_kernel_machine(
        rng, "abcdef", "".join(rng.choices("abcdef", k=300))
    )
    fragments = [*"abcdef" * 2, *" " * 5, ". "]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(1500)]
    )
    spans = LetterSpans(texts).with_runs(
        partial(toxicity._highest_margin_runs, machine)
    )
    top_margins = toxicity._top_two_margins(
        spans, machine.margins(spans.distinct), len(texts)
    )
    scores = toxicity.ToxicityModel(machine, np.array([1.0, 1.0, 0.0])).scores(texts)
    assert scores == pytest.approx(
        1 / (1 + np.exp(-top_margins.sum(axis=1))), rel=1e-12
    )


@pytest.mark.parametrize("shape", [(4, 0.85, 3), (2, 0.5, 4), (5, 0.7, 0)], ids=str)
def test_margins_above_threshold_are_exact_for_any_length_and_script(shape):
    rng = random.Random(4)
    alphabet = "ab" + "".join(map(chr, range(0x4E00, 0x4E80)))
    letters = "aaabbbx" + alphabet[-2:]
    strings = ["".join(rng.choices(letters, k=n % 21)) for n in range(5000)]
    coefficients = np.array([rng.uniform(-2, 2) for _ in range(100)])
    machine = KernelMachine(
        SubsequenceKernel(alphabet, *shape), strings[:100], coefficients, -1.2
    )
    margins = machine.margins(strings)
    for threshold in np.quantile(margins, [0, 0.3, 0.9]):
        assert np.array_equal(
            machine.margins_above(strings, threshold), margins.clip(threshold)
        )
    assert len(machine.margins_above([], 0)) == 0


def test_computes_exact_margins_only_for_candidate_spans(monkeypatch):
    # The insult is synthetic test data.
    machine = KernelMachine(
        SubsequenceKernel(ascii_lowercase), ["snorkwit"], np.array([3]), -1.2
    )
    model = toxicity.ToxicityModel(machine, np.array([1.0, 1.0, 0.0]))
    texts = pa.array(
        ["a snorkwit", "snor kwit", *EDGE_CASE_TEXTS, *map(sentence, range(300))]
    )
    spans = LetterSpans(texts).with_runs(
        partial(toxicity._highest_margin_runs, machine)
    )
    top_margins = toxicity._top_two_margins(
        spans, machine.margins(spans.distinct), len(texts)
    )

    original_margins = machine.margins
    scored_spans = []
    monkeypatch.setattr(
        machine,
        "margins",
        lambda batch: scored_spans.extend(batch) or original_margins(batch),
    )
    scores = model.scores(texts)
    assert scores == pytest.approx(
        1 / (1 + np.exp(-top_margins.sum(axis=1))), rel=1e-12
    )
    assert 0 < len(scored_spans) < len(spans.distinct) / 10
    for non_alpha_texts in ([None], [""], ["12 ?", None]):
        assert set(model.scores(pa.array(non_alpha_texts, pa.string()))) == {
            scores.min()
        }
