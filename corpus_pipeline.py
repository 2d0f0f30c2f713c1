"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All stages
except the last preserve their input columns, regardless of name. Every stage accepts empty tables, long texts are not
truncated, and documents with null or duplicate IDs are distinguished by their text.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewright.llm.decontamination import drop_contaminated
from aislewright.llm.jaccard_join import drop_near_duplicates
from aislewright.llm.line_dedup import drop_repeated_lines
from aislewright.llm.packing import pack_documents
from aislewright.llm.quality import LATEST_POLICY, drop_low_quality
from aislewright.llm.queries import default_tokenizer, read_table
from aislewright.llm.stages import run_stages
from aislewright.sources.scratch import scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the latest quality policy, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, documents left with too little text, and duplicate rows."""
    return drop_repeated_lines(docs, percent=80, policy=LATEST_POLICY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping the first document of each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning each chunk with its token IDs and position."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written as Parquet and read back.

    Outputs go to ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Pass the same
    ``work_dir`` again to resume a failed run.
    """
    return run_stages(
        spark, STAGES, str(sf_dir), work_dir or scratch_path(spark, "corpus")
    )
