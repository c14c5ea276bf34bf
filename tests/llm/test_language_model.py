import collections
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderloom.llm.language_model import score_texts
from orderloom.llm.queries import language_model_scores
from tests.llm.samples import documents, edge_case_rows, prose


class ReferenceModel:
    """Reference smoothed n-gram model that uses count dictionaries instead of an automaton."""

    def __init__(self, texts, order, smoothing):
        self.order, self.smoothing = order, smoothing
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = collections.Counter(
            ngram[i:] for ngram in ngrams for i in range(len(ngram))
        )
        self.total = len(ngrams)
        self.vocabulary = [ngram for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (None, *(text or "").encode().lower().split(), None)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        prior = self.smoothing * math.sqrt(1 + context_count)
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            context_count + prior
        )


@pytest.mark.parametrize("order, repeats", [(1, 0), (2, 0), (4, 0), (2, 100)])
def test_automaton_scores_match_reference_model(spark, order, repeats):
    rows = [(n, prose(n % 25, 5 + 9 * n).title()) for n in range(40)] + edge_case_rows()
    rows += [rows[20]] * repeats
    held_out = col("doc_id") % 3 == 1
    scored = score_texts(
        documents(spark, rows), held_out, order, 2.0, block_bytes=25_000
    ).collect()

    model = ReferenceModel(
        [text for n, text in rows if n is None or n % 3 != 1], order, 2.0
    )
    assert len(scored) == len(rows)
    for row in scored:
        ngrams = model.grams(dict(rows)[row.doc_id])
        n_known = sum(model.counts[ngram[-1:]] > 0 for ngram in ngrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            n_known,
            model.total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(model.chance(g[-1:])) for g in ngrams)
        )
        assert row.score == pytest.approx(
            sum(math.log10(model.chance(g)) for g in ngrams)
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceModel([prose(n) for n in range(5)], 3, 2.0)
    for ngram in model.grams(prose(0, 8) + " unseen ka"):
        tokens = [*model.vocabulary, (b"unknown",)]
        assert sum(
            model.chance(ngram[:-1] + token) for token in tokens
        ) == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_texts(documents(spark, [(1, "a b")]), lit(True)).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0)


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), lit(False)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores = language_model_scores(spark, str(data_root / "sf0.01"))
    totals = scores.filter("held_out").agg(F.sum("score"), F.sum("base_score"))
    ((model_score, baseline_score),) = totals.collect()
    assert baseline_score < model_score < 0
    final_plan = (
        totals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
