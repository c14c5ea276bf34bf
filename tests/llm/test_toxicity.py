import functools
import itertools

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from orderloom.llm.levenshtein import FuzzyLexicon
from orderloom.llm.queries import read_table, toxicity_scores
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import documents, frame, edge_case_rows, prose, collect_sorted

# The insults and the sentences containing them are synthetic test data.
INSULTS = ["nitwit", "blockhead", "dunce"]
TOXIC_VOCABULARY = [
    "".join(letters) for letters in itertools.product("fgjpqxy", repeat=4)
]
SPELLINGS = st.text("abé", max_size=6)


@functools.cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, substitution_cost)


def labels(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def fit_model_with(spark, toxic_texts, clean_texts=(), **options):
    """Fit a toxicity model on 30 documents per insult, 390 clean documents and the given texts."""
    toxic = [
        f"{prose(n, 30)} {INSULTS[n % 3]} {prose(-n, 30)}" for n in range(90)
    ] + toxic_texts
    texts = [*toxic, *map(prose, range(110, 500)), *clean_texts]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(texts))]
    return fit_toxicity(
        documents(spark, list(enumerate(texts))), labels(spark, label_rows), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, f"{prose(n, 30)} {INSULTS[n % 3]} {prose(-n, 30)}") for n in range(90)]
    rows += [(n, f"nitwit dunce blockhead rhubarb {n}") for n in range(90, 110)]
    rows += [
        (n, prose(n) + " dance" * (n % 20 == 0)) for n in range(110, 500)
    ] + edge_case_rows()
    label_rows = [(n, int(n < 110)) for n in range(500)]
    label_rows += [(None, 1), (1000, 0), (1001, None), (1007, 0)]
    return fit_toxicity(
        documents(spark, rows), labels(spark, label_rows), known_terms=["Dimwit"]
    )


@given(st.dictionaries(SPELLINGS, st.integers(0, 2)), st.lists(SPELLINGS))
@settings(deadline=None, database=None)
def test_automaton_finds_closest_term_within_max_edit_distance(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        distances = [(distance(word, term), term) for term in max_edits]
        matches = [
            (edits, term) for edits, term in distances if edits <= max_edits[term]
        ]
        assert lexicon.closest(word) == min(matches, default=None)


def test_lexicon_includes_insults_and_excludes_other_words_from_near_duplicates(model):
    assert set(model.lexicon.terms) == {*INSULTS, "dimwit"}
    assert model.lexicon.harmless == ("dance",)


@pytest.mark.parametrize("edits", [0, 40])
def test_heavily_duplicated_long_text_is_counted_once(spark, edits):
    duplicates = [
        " ".join(
            [*TOXIC_VOCABULARY[:n], prose(n, edits), *TOXIC_VOCABULARY[n + edits :]]
        )
        for n in range(240)
    ]
    expected = fit_model_with(spark, duplicates[:1])
    actual = fit_model_with(spark, duplicates)
    assert set(actual.lexicon.terms) == set(INSULTS)
    assert actual.lexicon == expected.lexicon
    assert actual.regression.weights == pytest.approx(expected.regression.weights)


def test_repeated_passage_does_not_exhaust_max_terms(spark):
    texts = [" ".join([prose(n + 500), *TOXIC_VOCABULARY[:20]]) for n in range(60)]
    assert set(fit_model_with(spark, texts, max_terms=4).lexicon.terms) == {
        *INSULTS,
        TOXIC_VOCABULARY[0],
    }


def test_lexicon_retains_insults_that_cooccur_in_repeated_passage(spark):
    texts = [f"{prose(n + 500)} nitwit dunce blockhead rhubarb" for n in range(240)]
    assert set(fit_model_with(spark, texts).lexicon.terms) == set(INSULTS)


def test_lexicon_excludes_benign_word_correlated_with_stronger_term(spark):
    toxic_texts = [
        f"{prose(n + 500)} {'nitwit' * (n >= 20)} rhubarb" for n in range(200)
    ]
    clean_texts = [f"{prose(n + 700)} rhubarb" for n in range(30)]
    assert set(fit_model_with(spark, toxic_texts, clean_texts).lexicon.terms) == set(
        INSULTS
    )


def test_duplicate_short_texts_do_not_raise_threshold_for_rare_insult(spark):
    rare_insult_texts = [f"{prose(n + 500)} lummox" for n in range(6)]
    model = fit_model_with(spark, rare_insult_texts + ["what a nitwit"] * 243)
    assert set(model.lexicon.terms) == {*INSULTS, "lummox"}


def test_near_duplicates_with_different_labels_are_both_counted(spark):
    clean_texts = [f"{prose(n + 500, 100)} cabbage" for n in range(20)]
    model = fit_model_with(
        spark, [f"{text} lummox" for text in clean_texts], clean_texts
    )
    assert set(model.lexicon.terms) == {*INSULTS, "lummox"}


def test_flags_misspelled_insults_but_not_quoted_mentions(spark, model):
    toxic_texts = [
        "What a NITWIT!",
        "you n1tw1t",
        "you nitwitt",
        "you bl*ckhed",
        "ka,dunce$$$",
    ]
    toxic_texts += ["a dimwit", '"ka" nitwit "lo"']
    clean_texts = [
        "we dance",
        'the sign read "nitwit" in red',
        "« dunce »",
        "a pupil was called a dunce",
    ]
    rows = [*enumerate(toxic_texts), *enumerate(clean_texts, 100), *edge_case_rows()]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.text for row in scored if row.score >= 0.5} == set(toxic_texts)
    assert {row.text for row in scored if row.n_misspelled} == {
        "you nitwitt",
        "you bl*ckhed",
    }
    assert {row.text for row in scored if row.n_mentioned} == set(clean_texts[1:])
    assert len({row.score for row in scored if not row.n_hits}) == 1


@pytest.mark.parametrize("marks, score", [([], 0.0), ([(1, 1)], 1.0)])
def test_empty_or_single_class_labels_produce_constant_score(spark, marks, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    scored = score_toxicity(docs, fit_toxicity(docs, labels(spark, marks)))
    assert collect_sorted(scored, "score") == [(score,)] * 2


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        labeled.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
