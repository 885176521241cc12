"""Span-level language identification for mixed-language text.

Each word's candidate languages are narrowed to those that use the scripts of its letters. The
candidates are then scored on the word's hashed character n-grams, as in naive Bayes, and Viterbi
decoding finds the best label sequence for the text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    lists,
    bounds_to_group_ids,
    is_run_start,
    to_struct_array,
    group_sums,
)
from rainfare.llm.tasks import (
    Columns,
    aggregate_counters,
    valid_text,
    with_derived_columns,
)
from rainfare.llm.texts import Texts, Words, byte_class, hash_strings, iter_slices

UNDETERMINED = "und"
SWITCH_PENALTY = 14.0
# The model uses about 0.5 MB per language.
MAX_LANGUAGES = 256

# The Unicode blocks of widely used scripts. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_SCRIPTS = len(SCRIPT_RANGES) + 1
# A language uses a script if it accounts for at least this share of the language's letters.
_MIN_SCRIPT_SHARE = 0.02
_WORD_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
# Smoothing weight of the all-language average in each language's n-gram probabilities.
_BACKGROUND_WEIGHT = 0.02
# Cap on one word's evidence against a candidate, so a single proper name cannot force a switch.
_WORD_EVIDENCE = 9.0
_EXCLUDED_SCORE = -1000.0
# The lattice has a cell per word and language, so slices shrink as languages are added.
_LATTICE_BYTES = 32 * 1024 * 1024
_PREDICTION_SCHEMA = """
    lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """An unused-script mask and n-gram log probabilities for each of ``languages``."""

    languages: list[str]
    lacks_script: np.ndarray
    log_chances: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES
    ) -> LanguageModel:
        """Train on every word of the texts with a non-null ``lang``, including duplicates.

        Without labelled texts, the model's only language is ``und``. Raises ``ValueError`` if there
        are more than ``max_languages`` languages.
        """
        labelled = docs.filter("lang IS NOT NULL").select(
            "lang", valid_text().alias("text")
        )
        language_rows = (
            labelled.select("lang").distinct().limit(max_languages + 1).collect()
        )
        languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]
        if len(languages) > max_languages:
            raise ValueError(f"lang has over {max_languages} values")
        shape = (len(languages), _SCRIPTS + 2**_FEATURE_BITS)
        counters = aggregate_counters(
            labelled, partial(_update_counts, languages=languages), shape
        )
        script_shares, ngram_probs = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            for counts in np.hsplit(counters, [_SCRIPTS])
        )
        smoothed_probs = (
            (1 - _BACKGROUND_WEIGHT) * ngram_probs
            + _BACKGROUND_WEIGHT * ngram_probs.mean(axis=0)
            + 1e-7
        )
        return cls(
            languages,
            script_shares < _MIN_SCRIPT_SHARE,
            np.log(smoothed_probs).astype(np.float32),
        )

    def identify(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add each text's ``spans``, its main language ``lang_pred`` and a ``score`` from 0 to 1.

        A span covers consecutive words in one language, with offsets in code points. The main
        language is the one with the most letters, with ties broken by name, and the score is its
        share of the letters times the confidence in its spans. A null text or one without letters
        gets ``und``, no spans and a score of 0. Only the text is used; other columns pass through
        unless they share a name with one of the three output columns.
        """
        slice_size = _LATTICE_BYTES // max(len(self.languages), 4)
        return with_derived_columns(
            docs,
            partial(self._label, penalty=switch_penalty),
            _PREDICTION_SCHEMA,
            None,
            slice_size,
        )

    def _word_scores(self, word_chars: _WordCodePoints) -> np.ndarray:
        """Return log likelihoods by language and word, relative to each word's best candidate."""
        scores = self.log_chances[:, word_chars.whole_words()].astype(np.float64)
        ngrams = list(word_chars.grams())
        for language_scores, log_probs in zip(scores, self.log_chances):
            lookup = np.append(log_probs, np.float32(0))
            language_scores += group_sums(
                sum(lookup[features] for features in ngrams), word_chars.bounds
            )
        script_mismatches = self.lacks_script.astype(
            np.float32
        ) @ word_chars.scripts.T.astype(np.float32)
        is_candidate = script_mismatches == script_mismatches.min(axis=0)
        # N-grams of different lengths cover the same letters, so their scores are averaged.
        scores = (
            scores - scores.max(axis=0, where=is_candidate, initial=-np.inf)
        ) / _MAX_NGRAM_LENGTH
        return np.where(
            is_candidate, np.maximum(scores, -_WORD_EVIDENCE), _EXCLUDED_SCORE
        ).astype("f4")

    def _label(self, texts: pa.Array, penalty: float) -> Columns:
        words = Texts.of(texts, lower=True).words(_WORD_BYTES)
        word_ids, vocabulary = words.coded()
        word_chars = _WordCodePoints(vocabulary)
        scores = self._word_scores(word_chars)
        letter_counts = word_chars.scripts.sum(axis=1)
        valid_indices = np.flatnonzero(letter_counts[word_ids])
        word_ids, bounds = word_ids[valid_indices], np.searchsorted(
            valid_indices, words.bounds
        )
        path = viterbi_decode(scores, word_ids, bounds, penalty)

        span_starts = np.union1d(
            np.flatnonzero(is_run_start(path)), bounds[bounds < len(path)]
        )
        span_bounds = np.append(span_starts, len(path))
        text_bounds = np.searchsorted(span_starts, bounds)
        span_scores = np.stack(
            [group_sums(word_scores[word_ids], span_bounds) for word_scores in scores]
        )
        labels = path[span_starts]
        span_sizes = group_sums(letter_counts[word_ids], span_bounds)
        confidence = np.exp(
            span_scores[labels, np.arange(len(labels))]
            - np.logaddexp.reduce(span_scores)
        )

        totals = np.zeros((2, len(texts), len(self.languages)))
        for total, values in zip(totals, (span_sizes, span_sizes * confidence)):
            np.add.at(total, (bounds_to_group_ids(text_bounds), labels), values)
        main_labels = totals[0].argmax(axis=1)
        total_letters = totals[0].sum(axis=1)
        language_names = pa.array([*self.languages, UNDETERMINED])
        spans = _spans(
            words,
            valid_indices[span_starts],
            valid_indices[span_bounds[1:] - 1],
            language_names.take(labels),
        )
        return {
            "lang_pred": language_names.take(
                np.where(total_letters > 0, main_labels, len(self.languages))
            ),
            "score": totals[1, np.arange(len(texts)), main_labels]
            / np.maximum(total_letters, 1),
            "spans": lists(spans, text_bounds),
        }


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi label of each word, given emission scores ``scores[label, word_id]``.

    All texts are decoded as one batch. The lattice is time-major (every text's first word, then its
    second, and so on), with the longest texts first so that unfinished texts stay contiguous.
    """
    lengths = np.diff(bounds)
    text_ids = bounds_to_group_ids(bounds)
    steps = np.arange(len(word_ids)) - bounds[text_ids]
    step_bounds = lengths_to_bounds(np.bincount(steps))
    lattice_indices = step_bounds[steps] + np.argsort(np.argsort(-lengths))[text_ids]
    time_major_ids = np.empty_like(word_ids)
    time_major_ids[lattice_indices] = word_ids
    lattice = scores.take(time_major_ids, axis=1)

    starts = step_bounds.tolist()
    transitions = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, (start, stop) in zip(starts, pairwise(starts[1:]))
    ]
    for prev_step, curr_step in transitions:
        prev_scores = lattice[:, prev_step]
        lattice[:, curr_step] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    path = lattice.argmax(axis=0)
    can_keep_label = lattice >= lattice.max(axis=0) - penalty
    columns = np.arange(len(word_ids))
    for prev_step, curr_step in reversed(transitions):
        np.copyto(
            path[prev_step],
            path[curr_step],
            where=can_keep_label[path[curr_step], columns[prev_step]],
        )
    return path[lattice_indices]


def _spans(
    words: Words,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
    language_names: pa.Array,
) -> pa.Array:
    byte_offsets = np.stack([words.starts[first_indices], words.ends[last_indices]])
    starts, ends = words.texts.character_offsets(byte_offsets)
    return to_struct_array(start=starts, end=ends, lang=language_names)


class _WordCodePoints:
    """Distinct words as lowercase code points, with their letter counts per script."""

    def __init__(self, vocabulary: pa.Array) -> None:
        self._words = pc.utf8_lower(vocabulary)
        text = Texts.of(self._words).content.decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.bounds = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        self._is_letter = np.strings.isalpha(code_points.view("<U1"))
        self._points = (code_points * self._is_letter).astype(np.uint64)

        script_lookup = np.full(
            int(code_points.max(initial=0)) + 1, _SCRIPTS - 1, np.uint8
        )
        for script, blocks in enumerate(SCRIPT_RANGES.values()):
            for first, last in blocks:
                script_lookup[first : last + 1] = script
        flat_indices = (
            bounds_to_group_ids(self.bounds) * _SCRIPTS + script_lookup[code_points]
        )[self._is_letter]
        counts = np.bincount(flat_indices, minlength=len(vocabulary) * _SCRIPTS)
        self.scripts = counts.reshape(-1, _SCRIPTS)

    def whole_words(self) -> np.ndarray:
        """Return the hashed feature index of each whole word."""
        return _feature_index(hash_strings(self._words))

    def grams(self) -> Iterator[np.ndarray]:
        """Yield, per n-gram length, the feature index of the n-gram ending at each code point.

        Non-letters are boundaries and may only appear at either end of an n-gram. Positions with no
        valid n-gram get a sentinel index, one past the last feature.
        """
        sentinel = 2**_FEATURE_BITS
        hashes = (self._points + np.uint64(1)) * np.uint64(GOLDEN_GAMMA)
        yield np.where(self._is_letter, _feature_index(hashes), sentinel)
        is_valid = np.ones(len(hashes), bool)
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes + np.roll(self._points, offset)) * np.uint64(GOLDEN_GAMMA)
            yield np.where(is_valid, _feature_index(hashes), sentinel)
            is_valid &= np.roll(self._is_letter, offset)


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _update_counts(
    counters: np.ndarray, batch: pa.RecordBatch, languages: list[str]
) -> None:
    for language in pc.unique(batch["lang"]):
        script_counts, ngram_counts = np.split(
            counters[languages.index(language.as_py())], [_SCRIPTS]
        )
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        for text_slice in iter_slices(texts):
            word_ids, vocabulary = (
                Texts.of(texts[text_slice], lower=True).words(_WORD_BYTES).coded()
            )
            word_chars = _WordCodePoints(vocabulary)
            word_counts = np.bincount(word_ids)
            script_counts += word_counts @ word_chars.scripts
            np.add.at(ngram_counts, word_chars.whole_words(), word_counts)
            weights = np.repeat(word_counts.astype(float), np.diff(word_chars.bounds))
            for features in word_chars.grams():
                ngram_counts += np.bincount(features, weights, len(ngram_counts) + 1)[
                    :-1
                ].astype(np.int64)
