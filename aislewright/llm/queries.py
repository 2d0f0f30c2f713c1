"""Entry points that apply each corpus operator to a full input table, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession

from aislewright.llm import quality
from aislewright.llm.decontamination import build_contamination_report
from aislewright.llm.jaccard_join import find_near_duplicate_groups
from aislewright.llm.language import identify_languages, learn_languages
from aislewright.llm.line_dedup import build_line_dedup_report
from aislewright.llm.main_text import extract_main_text
from aislewright.llm.packing import pack_documents
from aislewright.llm.repeats import remove_repeats, compute_repeat_sizes
from aislewright.llm.search import ranked_search, write_index
from aislewright.llm.sharding import assign_shards, make_shard_names, write_shards
from aislewright.sources.scratch import scratch_path

SHARDS = make_shard_names(64)

_HOLDOUT_CONDITION = "nvl(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the word-level vocabulary in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 90% Jaccard similarity of 3-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, percent=90, count_links=True
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, removing from each document those that are at least 80% similar to an earlier line."""
    return build_line_dedup_report(read_table(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token ID checksum."""
    return pack_documents(read_table(spark, data_dir), default_tokenizer()).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and latest policies."""
    return quality.apply_policy(
        quality.quality_ledger(read_table(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{quality.fails_any_rule(quality.POLICIES[quality.BASE_POLICY])} AS base_failed",
        "kept",
        "failure_bits",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy and rule, the documents that fail the rule and those that would be kept without it."""
    return quality.rule_ablations(quality.quality_ledger(read_table(spark, data_dir)))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and return per-document removal counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, occurrence count and one sample occurrence of each repeat of 100 bytes or more."""
    return compute_repeat_sizes(read_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% of documents outside the holdout set."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs,
        learn_languages(
            docs.filter(f"doc_id IS NOT NULL AND NOT {_HOLDOUT_CONDITION}")
        ),
    )
    return predictions.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def lookup_table_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards in a scratch directory, then read back each one's slot, shard and byte size."""
    sharded_df = assign_shards(read_table(spark, data_dir), SHARDS)
    path = scratch_path(spark, "shards")
    write_shards(sharded_df, path)
    stored_df = spark.read.schema(sharded_df.schema).parquet(path)
    return stored_df.selectExpr(
        "doc_id",
        "slot",
        "shard",
        "CAST(nvl(octet_length(text), 0) AS BIGINT) AS n_bytes",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    return build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring documents for each benchmark item."""
    return ranked_search(
        write_index(read_table(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
        k=20,
    )
