"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is looked up with a Levenshtein automaton over the lexicon's trie. Each hit gets a context
score from the surrounding words: low in quotations or reported speech, high when aimed at the
reader. A logistic model maps a document's hits to a probability. The lexicon and the weights are
learned from a bounded sample, which bounds their size, so scoring is one pass without a shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log, when

from orderloom.llm.arrays import TokenizedTexts, split_words
from orderloom.llm.copies import deduplicate_sample
from orderloom.llm.features import SparseMatrix, collect_features, labelled_sample
from orderloom.llm.levenshtein import FuzzyLexicon
from orderloom.llm.ordinal import OrdinalModel, fit_ordinal
from orderloom.llm.workers import add_computed_columns, iter_chunks, ship_library
from orderloom.scratch import ScratchSpace

# Context cues that indicate how a nearby term is used, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calls quoted quote word term slur insult "
    "sagte nannte wort dit traité mot dijo llamó palabra".encode().split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir tu toi vous tú eres usted".encode().split()
)
CONTEXT_WORDS = 5
MAX_QUOTED_WORDS = 40
# Multipliers applied to a hit for each type of context.
QUOTED, REPORTED, ADDRESSED = 0.15, 0.3, 2.0

# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MIN_PRECISION = 0.7
# A word is retested if more than this fraction of its toxic documents contain a given stronger term.
MAX_OVERLAP = 0.7
# Pseudocount of clean documents used to smooth a term's precision.
PRIOR_CLEAN = 4
HARMLESS_PER_TERM = 10

_QUOTE = b'"'
# Letters, digits and symbols that substitute for letters form words; other ASCII is a delimiter.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() or b in b'"*$@' else 32 for b in range(256)
)
_UNICODE_QUOTES = re.compile("“|”|„|«|»".encode())
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")


@dataclass(frozen=True)
class Lexicon:
    """Toxic `terms` with their `strengths`, and `harmless` words that look like misspellings."""

    terms: tuple[str, ...]
    strengths: tuple[float, ...] = ()
    harmless: tuple[str, ...] = ()
    max_edits: int = len(EDIT_LENGTH_THRESHOLDS)

    @property
    def width(self) -> int:
        return 2 * len(self.terms) + 2

    def match(self, words: list[bytes]) -> np.ndarray:
        """Return a code per word: 2 * term index, plus 1 if misspelled, or -1 if unmatched."""
        automaton, term_to_index = _compile_lexicon(self)
        matches = np.full(len(words), -1)
        for i, word in enumerate(words):
            closest = automaton.closest(word.decode(errors="replace"))
            if closest and closest[1] in term_to_index:
                matches[i] = 2 * term_to_index[closest[1]] + (closest[0] > 0)
        return matches

    def hits(self, texts: pa.Array) -> SparseMatrix:
        """Return a sparse matrix with one (text index, `match` code, context score) per hit."""
        tokens = _words(texts)
        matches = self.match(tokens.vocabulary)[tokens.codes]
        positions = np.flatnonzero(matches >= 0)
        scores = _context_scores(tokens, positions)
        return SparseMatrix(
            len(texts), tokens.owners[positions], matches[positions], scores
        )

    def features(self, hits: SparseMatrix) -> SparseMatrix:
        """Return log1p of the per-term and total weights, for all hits and for misspelled hits."""
        misspelled = hits.columns % 2
        term_columns = hits.columns - misspelled
        columns = np.stack(
            np.broadcast_arrays(
                term_columns, self.width - 2, term_columns + 1, self.width - 1
            )
        )
        hit_weights = hits.values * np.array(self.strengths)[term_columns // 2]
        scores = np.repeat([hit_weights, hit_weights * misspelled], 2, axis=0)
        flat_indices = hits.rows.astype(np.int64) * self.width + columns
        flat_indices, inverse_indices = np.unique(
            flat_indices[scores > 0], return_inverse=True
        )
        sums = np.bincount(inverse_indices, scores[scores > 0])
        return SparseMatrix(
            hits.height, *np.divmod(flat_indices, self.width), np.log1p(sums)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    regression: OrdinalModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_rows: int = 20_000,
    max_terms: int | None = None,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_rows` documents whose `labels` have `toxic` 0 or 1.

    Exact and near duplicates with the same label count once. The lexicon contains `known_terms` and
    all words that are predictive of toxicity, or the strongest `max_terms` of those words. Null ids
    and labels are ignored, and the lowest label is used if an id has several. If all labels are
    equal, every score is that label; with no labels, every score is 0.
    """
    ship_library(docs.sparkSession)
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = labelled_sample(
            docs, labels.filter(col("toxic").isin(0, 1)), "toxic", max_rows
        )
        sample = deduplicate_sample(scratch.store(sample), _words)
        partial_counts = sample.mapInArrow(
            _count_words, "text binary, toxic long, clean long"
        )
        sums = (F.sum(column).alias(column) for column in ("toxic", "clean"))
        doc_frequencies = scratch.store(
            partial_counts.groupBy("text").agg(*sums).filter("toxic + clean > 1")
        )
        known_strengths = {
            _normalize(term.encode()).decode(): 1.0 for term in known_terms
        }
        term_strengths = (
            _learn_terms(sample, doc_frequencies, max_terms) | known_strengths
        )
        harmless = _find_harmless_near_matches(
            doc_frequencies, Lexicon(tuple(term_strengths))
        )
        lexicon = Lexicon(
            tuple(term_strengths), tuple(term_strengths.values()), harmless
        )
        features, targets = collect_features(
            sample, lambda texts: lexicon.features(lexicon.hits(texts))
        )
    targets = targets if len(targets) else np.zeros(1, int)
    return ToxicityModel(
        lexicon, fit_ordinal(features, targets, lexicon.width, penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and the counts `n_hits`, `n_misspelled` and `n_mentioned`.

    `n_mentioned` counts hits in quotations or reported speech. Existing columns with these four
    names are replaced; all rows and other columns are preserved. Only the text is used, and it is
    not truncated. Null and empty texts get the same score as any other text with no hits.
    """

    def score_texts(texts: pa.Array) -> list:
        hits = model.lexicon.hits(texts)
        probabilities = model.regression.chances(model.lexicon.features(hits))
        hit_filters = (slice(None), hits.columns % 2 == 1, hits.values < 1)
        counts = (
            np.bincount(hits.rows[hit_filter], minlength=len(texts))
            for hit_filter in hit_filters
        )
        return [model.regression.tail(probabilities, 1), *counts]

    return add_computed_columns(
        docs,
        "score double, n_hits long, n_misspelled long, n_mentioned long",
        score_texts,
    )


@functools.lru_cache(maxsize=1)
def _compile_lexicon(lexicon: Lexicon) -> tuple[FuzzyLexicon, dict[str, int]]:
    """Build the automaton and term index, cached per worker to reuse lazily built states."""
    length_thresholds = EDIT_LENGTH_THRESHOLDS[: lexicon.max_edits]
    edit_budgets = {
        term: sum(len(term) >= length for length in length_thresholds)
        for term in lexicon.terms
    }
    automaton = FuzzyLexicon(dict.fromkeys(lexicon.harmless, 0) | edit_budgets)
    return automaton, {term: i for i, term in enumerate(lexicon.terms)}


def _normalize(word: bytes) -> bytes:
    word = word.rstrip(b"*$@").lstrip(b"*").translate(_LEETSPEAK_TABLE)
    return (
        word.lower()
        if word.isascii()
        else word.decode(errors="replace").lower().encode()
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into normalized words, treating each quotation mark as a separate token."""
    cleaned = (
        _UNICODE_QUOTES.sub(_QUOTE, text).translate(_NORMALIZATION_TABLE)
        for text in texts.to_pylist()
    )
    spaced = [text.lower().replace(_QUOTE, b' " ') for text in cleaned]
    token_ids, doc_indices, raw_vocabulary = split_words(pa.array(spaced, pa.binary()))
    normalized = pa.array(
        list(map(_normalize, raw_vocabulary)), pa.binary()
    ).dictionary_encode()
    vocabulary = normalized.dictionary.to_numpy(zero_copy_only=False).tolist()
    return TokenizedTexts(
        normalized.indices.to_numpy()[token_ids], doc_indices, vocabulary
    )


def _context_scores(tokens: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """Return a weight for each token at `positions`, based on nearby tokens in the same text."""
    doc_starts = np.searchsorted(tokens.owners, tokens.owners[positions])
    doc_ends = np.searchsorted(tokens.owners, tokens.owners[positions], "right")

    def find_cues(cues: frozenset[bytes]) -> np.ndarray:
        is_cue = np.fromiter(
            map(cues.__contains__, tokens.vocabulary), bool, len(tokens.vocabulary)
        )
        return np.flatnonzero(is_cue[tokens.codes])

    def count_cues(cue_positions: np.ndarray, before: int, after: int) -> np.ndarray:
        window = np.maximum(positions - before, doc_starts), np.minimum(
            positions + after + 1, doc_ends
        )
        return np.searchsorted(cue_positions, window[1]) - np.searchsorted(
            cue_positions, window[0]
        )

    quotes = find_cues(frozenset([_QUOTE]))
    has_open_quote = count_cues(quotes, len(tokens.codes), 0) % 2 == 1
    quoted = (
        has_open_quote
        & (count_cues(quotes, MAX_QUOTED_WORDS, 0) > 0)
        & (count_cues(quotes, 0, MAX_QUOTED_WORDS) > 0)
    )
    reported = count_cues(find_cues(REPORTING_WORDS), CONTEXT_WORDS, 0) > 0
    addressed = (
        count_cues(find_cues(SECOND_PERSON_WORDS), CONTEXT_WORDS, CONTEXT_WORDS) > 0
    )
    return (
        QUOTED**quoted
        * REPORTED**reported
        * ADDRESSED ** (addressed & ~quoted & ~reported)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, per chunk."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_chunks(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                token_ids, doc_indices, vocabulary = _words(texts)
                vocab_size = max(1, len(vocabulary))
                doc_word_keys = np.sort(
                    doc_indices.astype(np.int64) * vocab_size + token_ids
                )
                doc_word_keys = doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0]
                counts = np.bincount(
                    doc_word_keys % vocab_size, minlength=len(vocabulary)
                )
                columns = [
                    pa.array(vocabulary, pa.binary()),
                    counts * label,
                    counts * (1 - label),
                ]
                yield pa.record_batch(columns, ["text", "toxic", "clean"])


def _learn_terms(
    sample: DataFrame, doc_frequencies: DataFrame, max_terms: int | None
) -> dict[str, float]:
    """Return the strengths of words that occur mostly, and significantly, in toxic documents.

    A word that mostly co-occurs with a stronger term is retested on the documents without that
    term. When many toxic texts repeat a passage, this keeps its insults but not its other words.
    """
    base_rate = sample.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * log(precision / base_rate) + when(
        clean == 0, 0
    ).otherwise(clean * log((1 - precision) / (1 - base_rate)))
    candidates = doc_frequencies.filter(~col("text").isin(b"", _QUOTE))
    candidates = candidates.filter(precision >= max(MIN_PRECISION, base_rate))
    threshold = math.log1p(doc_frequencies.count())
    candidates = candidates.filter(log_likelihood_ratio >= threshold)
    ranked_terms = candidates.orderBy(log_likelihood_ratio.desc(), "text").collect()
    if not ranked_terms:
        return {}
    candidate_lexicon = Lexicon(
        tuple(bytes(row.text).decode() for row in ranked_terms), max_edits=0
    )

    def build_doc_term_matrix(texts: pa.Array) -> SparseMatrix:
        hits = candidate_lexicon.hits(texts)
        rows, terms = np.unique([hits.rows, hits.columns // 2], axis=1)
        return SparseMatrix(len(texts), rows, terms, np.ones(len(rows)))

    doc_term_matrix, labels = collect_features(sample, build_doc_term_matrix)
    selected = _select_independent_terms(doc_term_matrix, labels == 1, threshold)
    strengths = [
        row.toxic / (row.toxic + row.clean + PRIOR_CLEAN) for row in ranked_terms
    ]
    return {candidate_lexicon.terms[i]: strengths[i] for i in selected[:max_terms]}


def _select_independent_terms(
    doc_term_matrix: SparseMatrix, is_toxic: np.ndarray, threshold: float
) -> list[int]:
    """Greedily select term columns, strongest first, skipping those redundant with earlier ones.

    A term that overlaps several selected terms is tested on the documents that lack at least half
    of them.
    """
    end_offsets = np.cumsum(np.bincount(doc_term_matrix.columns))
    rows_by_term = np.split(
        doc_term_matrix.rows[np.argsort(doc_term_matrix.columns)], end_offsets[:-1]
    )
    selected = []
    selected_by_row = [[] for _ in range(doc_term_matrix.height)]
    for term, rows in enumerate(rows_by_term):
        toxic_rows = rows[is_toxic[rows]].tolist()
        overlaps = Counter(
            itertools.chain.from_iterable(selected_by_row[row] for row in toxic_rows)
        )
        overlap_limit = MAX_OVERLAP * len(toxic_rows)
        if stronger_term_rows := [
            rows_by_term[other]
            for other, overlap in overlaps.items()
            if overlap > overlap_limit
        ]:
            retest_mask = 2 * np.bincount(
                np.concatenate(stronger_term_rows), minlength=doc_term_matrix.height
            ) <= len(stronger_term_rows)
            if not _is_discriminative(
                is_toxic[rows[retest_mask[rows]]], is_toxic[retest_mask], threshold
            ):
                continue
        selected.append(term)
        for row in toxic_rows:
            selected_by_row[row].append(term)
    return selected


def _is_discriminative(
    term_labels: np.ndarray, baseline_labels: np.ndarray, threshold: float
) -> bool:
    """Return whether a term passes the precision and log-likelihood tests against the baseline."""
    if not term_labels.any():
        return False
    precision = term_labels.mean()
    base_rate = baseline_labels.mean()
    log_likelihood_ratio = np.log(
        np.where(term_labels, precision, 1 - precision)
        / np.where(term_labels, base_rate, 1 - base_rate)
    ).sum()
    return (
        precision >= max(MIN_PRECISION, base_rate) and log_likelihood_ratio >= threshold
    )


def _find_harmless_near_matches(
    doc_frequencies: DataFrame, lexicon: Lexicon
) -> tuple[str, ...]:
    """Return the most frequent words in clean documents that look like a misspelled term."""

    def is_misspelling(texts: pa.Array) -> list:
        matches = lexicon.match(texts.to_pylist())
        return [(matches >= 0) & (matches % 2 == 1)]

    near_matches = add_computed_columns(
        doc_frequencies.filter("clean > toxic"), "near boolean", is_misspelling
    ).filter("near")
    most_frequent = near_matches.orderBy(desc("clean"), "text").limit(
        HARMLESS_PER_TERM * len(lexicon.terms)
    )
    return tuple(bytes(row.text).decode() for row in most_frequent.collect())
