"""Pipeline that turns raw documents into shuffled training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is a directory of the tables described in
`shopgrade.llm.runs`. Every stage except the last preserves its input columns, regardless of their names, and every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shopgrade.llm.decontamination import drop_contaminated
from shopgrade.llm.mixing import mix
from shopgrade.llm.near_duplicates import drop_near_duplicates
from shopgrade.llm.quality import fit_quality_model
from shopgrade.llm.runs import read_corpus_table, assign_cyclic_weights
from shopgrade.llm.runtime import store
from shopgrade.llm.tokens import Vocabulary
from shopgrade.llm.training_order import write_training_order
from shopgrade.storage.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null and blank texts are rejected. Texts are scored without truncation, and duplicate rows are scored independently.
    """
    return fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped, duplicate rows are kept once, and all null and blank texts form one cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, null ids and duplicates are not filtered out."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, returning one row per contiguous span of sampled words.

    Null is treated as a regular source, texts with no words are dropped, and duplicate rows are sampled independently.
    If an `n_chars` column exists, it is set to the length of the sampled text.
    """
    mixed_df = mix(docs, assign_cyclic_weights(docs)).as_documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shuffled binary token shards and return all sequences read back from them.

    Every row is included, even duplicates, and null text is treated as empty.
    """
    return write_training_order(docs, scratch_folder(spark), Vocabulary.load()).read(
        spark
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next stage to read.

    The first stage drops null and blank texts, and the second drops null ids and duplicate rows. Extra columns and
    nulls in other columns pass through. An empty corpus produces no sequences.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
