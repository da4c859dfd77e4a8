"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``.

Each ``_SQL`` constant is a brute-force DuckDB reference implementation of the corresponding function.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapegrid.llm.corpus import load, get_tokenizer_path
from shapegrid.llm.decontamination import find_contamination
from shapegrid.llm.infilling import DEFAULT_SENTINELS, fill_in_middle
from shapegrid.llm.jaccard import jaccard_join
from shapegrid.llm.lexical_search import LexicalIndex
from shapegrid.llm.mixing import MixPlan, mix_sources
from shapegrid.llm.permutation_index import nearest_neighbours
from shapegrid.llm.resampling import select_by_quality
from shapegrid.llm.secret_scan import BASE_RULES, scan_secrets
from shapegrid.llm.sentence_pieces import SentencePieceTokenizer
from shapegrid.llm.token_counts import Vocabulary, count_tokens
from shapegrid.llm.token_files import TokenFiles
from shapegrid.llm.toxicity import ToxicityModel
from shapegrid.runtime import new_scratch_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = SENTENCEPIECE_MODEL
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5
QUERY_STRIDE = 50

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram vocabulary.

    The pieces and scores come from a BPE model file, so the counts differ from those of that model's own tokenizer.
    """
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(COUNTING_VOCABULARY))
    return count_tokens(load(spark, data_dir, "documents"), vocabulary)


JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([w[i : i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id
FROM documents d
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join(load(spark, data_dir, "documents"), count_links=False).drop(
        "row_key"
    )


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding one of five folds out of training."""
    documents = load(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    )
    scored = ToxicityModel.fit(
        documents, load(spark, data_dir, "labels").where(~is_held_out)
    ).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality target set and whether it is sampled."""
    return select_by_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    ).drop("row_key")


def permutation_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of every fiftieth embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0), k=5
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read them back and return each document's offset and checksum."""
    return token_checksums(write_training_tokens(load(spark, data_dir, "documents")))


_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS w FROM documents),
windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item, unnest([w[i : i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_WORDS} AS w FROM benchmark) WHERE len(w) > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first,
           unnest([w[i : i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS n FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(first, first + len(phrase))) AS word FROM phrases NATURAL JOIN windows)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    overlap = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return (
        build_training_mix(load(spark, data_dir, "documents"))
        .documents()
        .drop("row_key")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the three base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece, appending EOS, and return digests of the ids and the decoded text."""
    tokenizer = SentencePieceTokenizer.load(
        spark, get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return tokenizer.encode(
        load(spark, data_dir, "documents"), add_end=True, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS t,
           regexp_extract_all(t, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           [('0x' || sha256(concat('42:', doc_id))[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(units[1 : a], ''), '') AS p,
           coalesce(array_to_string(units[a + 1 : b], ''), '') AS m,
           coalesce(array_to_string(units[b + 1 : n], ''), '') AS s,
           CASE WHEN t = '' OR regexp_matches(t, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(p)) AS prefix_chars, if(form = 'plain', NULL, length(m)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
                        WHEN 'spm' THEN '<S>' || s || '<P>' || p || '<M>' || m ELSE t END) AS output_sha256,
       sha256(t) AS restored_sha256
FROM cut
"""


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle (FIM) to half of the documents and return digests of the output and restored text."""
    return fill_in_middle(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(DEFAULT_SENTINELS.restore(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


BENCHMARK_RETRIEVAL_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS terms, len(terms) AS n FROM documents WHERE n > 0),
totals AS (SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_terms FROM texts),
postings AS (
    SELECT doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, n, unnest(terms) AS term FROM texts) GROUP BY doc_id, n, term
),
scored AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_WORDS}) AS term FROM benchmark) JOIN postings USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


def benchmark_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return LexicalIndex.build(load(spark, data_dir, "documents")).search(
        load(spark, data_dir, "benchmark"), k=50
    )


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling source weights 5, 2 and 1, with at most two epochs per source."""

    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(documents, assign_weights, budget_share=1.5, max_epochs=2)


def write_training_tokens(documents: DataFrame, path: str | None = None) -> TokenFiles:
    """Write the documents' token ids to ``path``, by default a new path in the session's shared scratch directory."""
    path = path or new_scratch_path(documents.sparkSession, "tokens")
    return TokenFiles.write(
        documents, path, get_tokenizer_path(TRAINING_TOKENIZER), EOS_ID
    )


def token_checksums(files: TokenFiles) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)``, computing the CRC-32 over the ids as little-endian int32."""

    def checksum_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"].flatten().to_numpy().astype("<i4", copy=False)
            bounds = pairwise(
                [0, *np.cumsum(batch["token_ids"].value_lengths().to_numpy())]
            )
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    return files.read().mapInArrow(
        checksum_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
