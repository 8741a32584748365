"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Results are written to shared storage between stages, so losing an executor only
reruns its active tasks. Documents with a null id pass through both deduplication stages unchanged, and are
processed normally by the other stages.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.llm.corpus import read_corpus_table
from tallyfolio.llm.decontamination import drop_contaminated
from tallyfolio.llm.line_dedup import drop_repeated_lines
from tallyfolio.llm.queries import build_packing_manifest, get_toxicity_model
from tallyfolio.llm.simhash import drop_near_duplicates
from tallyfolio.llm.toxicity import drop_toxic
from tallyfolio.storage.scratch import new_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, get_toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop documents that become blank. Null and empty texts are kept."""
    return drop_repeated_lines(docs, threshold=0.8)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. All null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, returning one row per segment. Null and empty texts emit only an end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = (output_dir / name).store(stage(spark, docs, sf_dir))
    return docs
