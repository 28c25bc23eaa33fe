"""Filter raw documents by toxicity and quality, deduplicate them, and pack them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables. Every
stage except the last filters rows without modifying any column. Nulls in any column and duplicate rows are supported,
and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import (
    exact_dedup,
    packing,
    quality_classifier,
    queries,
    simhash,
    toxicity,
)
from tillwatch.llm.tokenizing import resolve_tokenizer_path
from tillwatch.session import build_session
from tillwatch.sources.scratch import (
    new_intermediate_path,
    new_scratch_path,
    short_lived,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled data in ``sf_dir``. Keep null and empty texts."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words and those rejected by a classifier trained on heuristic labels for ``docs``."""
    return quality_classifier.drop_low_quality(
        docs, quality_classifier.fit_quality_model(docs)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (three-word shingles, Hamming distance at most 2)."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the pieces with their token ids. Null text yields only the end token."""
    pieces_df = packing.pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER_FILE), queries.SEQUENCE_END_ID
    )
    return queries.with_piece_checksums(pieces_df, "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack),
]


@short_lived()
def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the pieces, saved to the new path ``output`` if given.

    Each stage's output is materialized to shared storage, so losing an executor never recomputes an earlier stage.
    """
    stage_paths = [new_intermediate_path(spark, name) for name, _ in STAGES[:-1]]
    stage_paths.append(output or new_scratch_path(spark, "pieces"))
    docs = queries.read_table(spark, sf_dir, "documents")
    for (_, stage), stage_path in zip(STAGES, stage_paths):
        with short_lived():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
