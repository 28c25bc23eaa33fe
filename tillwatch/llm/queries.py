"""Queries that run the text operators on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) for a subset of them,
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``. Tokenizers are loaded from ``TOKENIZER_DIR``.
Token ids and decoded texts are reported as digests, which is enough to compare two runs.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from tillwatch.llm import (
    bpe,
    exact_dedup,
    language_model,
    main_text,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_files,
    toxicity,
)
from tillwatch.llm.frames import join_labels
from tillwatch.llm.tokenizing import token_count, resolve_tokenizer_path
from tillwatch.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1

# (number of folds, index of the held-out fold)
TOXICITY_FOLD = (3, 1)
LANGUAGE_MODEL_FOLD = (7, 2)

# Reference implementation of exact_duplicates in DuckDB SQL. Not designed to scale.
EXACT_DUPLICATES_SQL = (
    resources.files(__package__) / "sql" / "exact_duplicates.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    decoded_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return decoded_df.select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier trained on the same documents, without labels."""
    documents = read_table(spark, data_dir, "documents")
    return quality_classifier.score_quality(
        documents, quality_classifier.fit_quality_model(documents)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its content lines, and whether it passes the rules on both."""
    documents = read_table(spark, data_dir, "documents")
    examples_df = quality_rules.build_line_examples(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_quality_rules(
        documents, quality_rules.fit_line_labeller(examples_df)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the documents are held out from training for evaluation."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_lexicon(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", is_in_fold(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def train_toxicity_lexicon(
    spark: SparkSession, data_dir: str, sample_size: int = toxicity.SAMPLE_SIZE
) -> toxicity.Lexicon:
    """Train a toxicity lexicon on at most ``sample_size`` labels from outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_in_fold(*TOXICITY_FOLD))
    return toxicity.learn_lexicon(
        join_labels(
            read_table(spark, data_dir, "documents"), labels, "toxic", sample_size
        )
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, notices, adverts and comments."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read them back, returning each document's start offset, token count and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_path, resolve_tokenizer_path(TOKENIZER_FILE), FILE_END_ID
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        token_count("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    return simhash.find_near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds, and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(*LANGUAGE_MODEL_FOLD)
    model = language_model.fit_language_model(documents.filter(~is_held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 512, 1,024 or 2,048 tokens, and return each segment's placement."""
    documents = read_table(spark, data_dir, "documents")
    return with_piece_checksums(
        packing.pack_documents(
            documents, resolve_tokenizer_path(TOKENIZER_FILE), SEQUENCE_END_ID
        )
    )


def with_piece_checksums(segments_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return packed segments with a checksum in place of their token ids, plus any ``extra_columns``."""
    checksum = crc32("token_ids").alias("ids_crc32")
    placement_columns = ["sequence_id", "offset", "window", "step_id", "replica"]
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_columns,
        *extra_columns,
    )
