import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from orderloom.llm.features import SparseMatrix, bounded_sample
from orderloom.llm.ordinal import fit_ordinal
from orderloom.llm.quality import fit_quality, grade_documents
from orderloom.llm.queries import quality_grades, read_table
from tests.llm.samples import documents, frame, edge_case_rows, prose, collect_sorted


def create_ratings_df(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), grade=pa.int32())


def make_corrupted_text(seed, grade):
    """Generate synthetic text in which a lower grade (0 to 3) corrupts more words."""
    words = prose(seed).split()
    return " ".join(word + "$$$" * (n % 3 >= grade) for n, word in enumerate(words))


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20_000, 2))
    labels = 10 * np.searchsorted([-1, 0.5, 2], x @ [2, -1] + rng.logistic(size=len(x)))
    features = SparseMatrix(len(x), *np.indices(x.shape).reshape(2, -1), x.ravel())
    model = fit_ordinal(features, labels, width=2, penalty=0.01)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.weights == pytest.approx([2, -1], abs=0.06)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.06)
    assert model.chances(features).sum(axis=1) == pytest.approx(1)


def test_bounded_sample_selects_rows_with_smallest_hashes(spark):
    df = spark.range(5000).toDF("doc_id")
    assert bounded_sample(df, 50).collect() == df.orderBy(xxhash64("doc_id")).head(50)


def test_grades_are_correct_for_unseen_documents_and_in_range_for_edge_cases(spark):
    rows = [(n, make_corrupted_text(n, n % 4)) for n in range(300)] + edge_case_rows()
    ratings = [(n, n % 4) for n in range(200)]
    ratings += [(0, 3), (None, 0), (250, None), (1000, 1), (9999, 0)]
    docs = documents(spark, rows)
    graded = grade_documents(
        docs, fit_quality(docs, create_ratings_df(spark, ratings)), min_grade=2
    ).collect()
    assert len(graded) == len(rows)
    for row in graded:
        assert 0 <= row.expected_grade <= 3 and row.keep == (
            row.tail_probability >= 0.5
        )
        if row.doc_id in range(200, 300):
            assert (round(row.expected_grade), row.keep) == (
                row.doc_id % 4,
                row.doc_id % 4 >= 2,
            )
    assert (
        len({row.expected_grade for row in graded if not (row.text or "").strip()}) == 1
    )


@pytest.mark.parametrize(
    "rated, wanted", [([], (2.0, 1.0, True)), ([(1, 0)], (0.0, 0.0, False))]
)
def test_empty_ratings_keep_all_rows_and_single_class_predicts_constant_grade(
    spark, rated, wanted
):
    docs = documents(spark, [(1, None), (2, "a")])
    graded = grade_documents(
        docs, fit_quality(docs, create_ratings_df(spark, rated)), min_grade=2
    )
    assert (
        collect_sorted(graded, "expected_grade", "tail_probability", "keep")
        == [wanted] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        grade_documents(
            docs, fit_quality(docs, create_ratings_df(spark, [(1, 1)])), 1
        ).collect()
        == []
    )


def test_quality_filter_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled = quality_grades(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    is_correct = (col("keep") == (col("quality") == 1)).cast("int")
    assert labeled.filter("held_out").agg(avg(is_correct)).first()[0] > 0.97
