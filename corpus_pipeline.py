"""Turn raw documents into token shards: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --py-files lotcheck.zip corpus_pipeline.py DATA_DIR TOKEN_FOLDER [--seed N]

``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage's output is
materialized in the cluster's shared storage before the next stage reads it. Shards are sorted by
``doc_id`` or, given a seed, shuffled to spread out the copies created by upsampling.

Stages operate on whole texts, pass other columns through unchanged regardless of their names, and
return empty output for empty input. A text that is null or has no words is rejected by the quality
filter, never counts as a duplicate or as contaminated, is never sampled into the mix, and would be
encoded as just the end token. Near-deduplication keeps one of each set of identical rows; the other
stages treat each row as a separate document. The quality threshold is inclusive, the smallest id is
kept among identical texts, and ties in the mix or the shards are broken by row content. If no
document is labelled, the quality filter warns and rejects only texts with no words.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lotcheck.llm.decontamination import decontaminate
from lotcheck.llm.mixing import count_words, mix_corpus
from lotcheck.llm.near_dedup import drop_near_duplicates
from lotcheck.llm.quality import fit_quality, filter_by_quality
from lotcheck.llm.queries import (
    DECISION_THRESHOLD,
    cyclic_weights,
    read_labels,
    read_table,
    write_and_verify,
)
from lotcheck.scratch import materialize, new_scratch_path
from lotcheck.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a vote of their labelled neighbours."""
    model = fit_quality(docs, read_labels(spark, data_dir, "quality"))
    return filter_by_quality(docs, model, DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match the target source weights."""
    return mix_corpus(docs, cyclic_weights, count_words(docs["text"]))


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    output_dir: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Write the token shards and return one row per document read back from them."""
    return write_and_verify(docs, output_dir or new_scratch_path(spark), seed=seed)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    data_dir: str,
    token_folder: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Run all stages on ``documents``. Without ``token_folder``, shards are session-scoped."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return write_stage(spark, docs, data_dir, token_folder, seed)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("token_folder")
    parser.add_argument("--seed", type=int, help="shuffle the documents in the shards")
    args = parser.parse_args()
    written_df = run(build_session(), args.data_dir, args.token_folder, args.seed)
    written_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
