"""Jobs that run each operator on a folder of Parquet tables and return a compact report.

The folder contains the tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from orderloom.llm.decontamination import find_contamination
from orderloom.llm.language_model import score_texts
from orderloom.llm.packing import pack_pieces, tokenize_and_chunk
from orderloom.llm.pii import find_pii, fit_pii
from orderloom.llm.pii_patterns import PATTERN_KINDS
from orderloom.llm.quality import fit_quality, grade_documents
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.simhash import near_duplicate_groups
from orderloom.llm.top_k import quantize, top_inner_products
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.llm.warc import read_archive, write_archive
from orderloom.operators.joins import skew_safe_join
from orderloom.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
# The grades of a labelled document: junk, well written but toxic, and well written and clean.
JUNK, READABLE, CLEAN = range(3)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, one of five fixed folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def fit_and_grade(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside fold 0 and grade `docs`, setting `keep` for all but junk."""
    grade = when(col("quality") == 0, JUNK).when(
        col("quality") == 1, when(col("toxic") == 1, READABLE).otherwise(CLEAN)
    )
    ratings = labels.filter(~in_fold(0)).select("doc_id", grade.alias("grade"))
    return grade_documents(docs, fit_quality(docs, ratings), min_grade=READABLE)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the 2048-token sequences and a checksum of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's pattern match counts, a digest of the matches, and all PII spans."""

    def format_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter("pattern_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, folder, "documents")
    return find_pii(docs, fit_pii(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under a model trained with fold 1 held out."""
    return score_texts(read_table(spark, folder, "documents"), held_out=in_fold(1))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in repeats of 100+ bytes, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected grade, probability of not being junk, and `keep` flag."""
    docs = fit_and_grade(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    held_out = in_fold(0).alias("held_out")
    return docs.select("doc_id", held_out, "expected_grade", "tail_probability", "keep")


def archived_pages(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Round-trip all pages through a WARC archive and resolve each revisit to its original page."""
    archive_path = archive_path or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path)
    payload_size = octet_length("payload").cast("long")
    records = (
        read_archive(spark, archive_path)
        .withColumn("size", payload_size)
        .drop("payload", "url")
    )
    records = materialize(
        records.withColumn("source", coalesce("refers_to", "record_id"))
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "source", "page_id AS source_page", "size AS payload_bytes"
    )
    return skew_safe_join(records, responses.distinct(), "source", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("source_page")).alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity probability from a model trained on labels outside fold 0."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~in_fold(0)))
    return score_toxicity(docs, model).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelled",
        "n_mentioned",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 inner products for each embedding whose id is divisible by 100."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, and which items match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
