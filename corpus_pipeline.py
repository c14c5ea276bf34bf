"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py INPUT OUTPUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. All stages
except the last preserve their input columns, regardless of name, and pass nulls through.
Null text is treated as empty, long text is not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size, struct

from orderloom.llm.decontamination import find_contamination
from orderloom.llm.pii import fit_pii, redact_pii
from orderloom.llm.queries import fit_and_grade, packing_plan, read_table
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.scratch import ScratchSpace, temporary_results
from orderloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Duplicate rows are kept or dropped together."""
    labels = read_table(spark, sf_dir, "labels")
    return _apply_filter(
        docs, lambda texts: fit_and_grade(texts, labels).filter("keep")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark n-gram. Duplicate rows are kept or dropped together."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = size("hit_words") == 0
    return _apply_filter(
        docs, lambda texts: find_contamination(texts, benchmark).filter(is_clean)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. No rows are dropped."""
    redacted = redact_pii(docs, fit_pii(docs))
    if "n_chars" not in docs.columns:
        return redacted
    length = coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing the intermediate results between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        # Packing materializes its chunks, so the scratch tables can safely be deleted on exit.
        return packing_stage(spark, docs, sf_dir)


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that pass `filter_fn`, with their original columns and values."""
    return filter_fn(docs.select("doc_id", "text", struct("*").alias("row"))).select(
        "row.*"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder with the tables")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_results(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
