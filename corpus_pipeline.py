"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage but the last returns rows of ``docs`` with all columns unchanged,
regardless of their names. Empty input produces empty output at every stage, and text is never truncated.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.llm.corpus import drop_rows_by_key, load, replicate_rows
from shapegrid.llm.decontamination import find_contamination
from shapegrid.llm.jaccard import jaccard_join
from shapegrid.llm.queries import (
    token_checksums,
    build_training_mix,
    write_training_tokens,
)
from shapegrid.llm.resampling import select_by_quality
from shapegrid.runtime import materialize_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling, with highly rated documents as the target.

    Null and blank texts are dropped. Rows with null ids are evaluated on their text, and duplicate rows are
    kept or dropped together.
    """
    return drop_rows_by_key(
        docs,
        select_by_quality(docs, load(spark, sf_dir, "labels")).where(
            ~F.col("selected")
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, and one row from each set of exact duplicates.

    Texts with no words never match another document and are kept, as are rows with a null id.
    """
    canonical_df = jaccard_join(docs, count_links=False).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    return replicate_rows(
        docs, canonical_df.select("row_key", F.lit(1).alias("copies")).distinct()
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Rows with null ids and duplicate rows are each evaluated on their text.
    """
    return drop_rows_by_key(
        docs,
        find_contamination(docs, load(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document zero, one or two times according to the training mix, keeping its original id.

    The one partially sampled document per source is rounded to a whole number of copies. Texts with no words
    are dropped, a null source forms its own group, and null ids and duplicate rows count as separate documents.
    """
    sampled_df = build_training_mix(docs).documents().where(F.col("taken") > 0)
    copies = F.round(F.col("taken") / F.col("size")).cast("bigint")
    return replicate_rows(docs, sampled_df.select("row_key", copies.alias("copies")))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and read them back as ``(doc_id, start, n_tokens, ids_crc32)``.

    Every row is written, including duplicates and null ids. A null or empty text is encoded as just the
    end-of-text token.
    """
    token_files = write_training_tokens(docs)
    logging.getLogger(__name__).info("wrote the token files to %s", token_files.path)
    return token_checksums(token_files)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
