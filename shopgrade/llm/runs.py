"""Preconfigured jobs for the corpus operators. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains these tables as `<name>.parquet`:

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality
    benchmark   item_id, text
    pages       page_id, url, html
    embeddings  vec_id, embedding

Jobs write any files to scratch space. For persistent output, call the operators directly with your own folder.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    posexplode,
    row_number,
    sha2,
)

from shopgrade.functions.arrays import count_where
from shopgrade.llm.archive import archive_pages, index_pages
from shopgrade.llm.clustering import cluster_vectors
from shopgrade.llm.decontamination import build_contamination_report
from shopgrade.llm.language import fit_language_identifier
from shopgrade.llm.mixing import mix
from shopgrade.llm.near_duplicates import cluster_near_duplicates
from shopgrade.llm.pitman_yor import fit_pitman_yor
from shopgrade.llm.quality import fit_quality_model
from shopgrade.llm.secret_scan import BASE_RULES, find_secrets, format_spans
from shopgrade.llm.sharding import write_shards
from shopgrade.llm.tokens import Vocabulary
from shopgrade.llm.training_order import write_training_order
from shopgrade.llm.vectors import quantize, infer_dimensions
from shopgrade.llm.warc import read_warc, write_warc
from shopgrade.llm.whitening import fit_whitening
from shopgrade.session import configure
from shopgrade.storage.scratch import scratch_folder, temporary_results

_NUM_SHARDS = 16

# Pages have no capture timestamp. Use a fixed one so that every run writes identical records.
_CAPTURED_AT = datetime(2025, 6, 30, tzinfo=UTC)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def run_quality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def run_perplexity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model and a unigram baseline, both trained on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(10, 0)
    scores = fit_pitman_yor(documents.filter(~held_out)).score(documents)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def run_language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the `lang` labels of 75% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = fit_language_identifier(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary token shards, then read back and return every sequence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_training_order(
        documents, scratch_folder(spark), Vocabulary.load()
    ).read(spark)


def run_near_duplicate_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, flagging all but the cluster's lowest id as `is_duplicate`."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def run_corpus_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 Parquet shards and return each document's location, size and checksum.

    The balancing strategy (`law`) is `rows`, meaning shards have equal row counts. Changing the shard count
    repartitions all rows, so `grown_shard`, the shard a row would move to, is always null.
    """
    sharded = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        scratch_folder(spark),
        _NUM_SHARDS,
    )
    content = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_archive_indexing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages in a content-addressed archive, export its records to WARC files, and index those files."""
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_folder = scratch_folder(spark)
    with temporary_results():
        write_warc(
            archive_pages(pages, scratch_folder(spark), _CAPTURED_AT).records(),
            warc_folder,
        )
    return index_pages(read_warc(spark, warc_folder))


def run_contamination_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, either verbatim or with substituted values."""
    return build_contamination_report(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def assign_cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source").distinct().withColumn("weight", source_index % 3 + 1)
    )


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using `assign_cyclic_weights`, with the corpus word count as budget. Return per-document usage."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix(documents, assign_cyclic_weights(documents)).usage()


def run_embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and whiten them along the top four principal components.

    Returns one row per vector and component. Each row also has the distinct vector count `n`, the vector's exact
    `deviation` from the mean, the component's `explained` variance ratio, and the fit's `identity_error`.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    dimensions = infer_dimensions(embeddings)
    vectors = quantize(embeddings, scale=256, dimensions=dimensions)
    model = fit_whitening(vectors, dimensions, components=4)
    whitened = vectors.select(
        "vec_id",
        model.deviation().alias("deviation"),
        model.whitened().alias("coordinates"),
    )
    return whitened.select(
        "*", posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 64-dimensional embeddings, quantized to steps of 1/64, into 16 clusters with inertia and centroid digest."""
    clustering = cluster_vectors(
        quantize(
            read_corpus_table(spark, data_dir, "embeddings"), scale=64, dimensions=64
        )
    )
    cluster_inertias, total_inertia = clustering.inertias()
    return clustering.members.select(
        "vec_id",
        "cluster",
        "distance",
        lit(cluster_inertias)
        .cast("array<bigint>")[col("cluster")]
        .alias("cluster_inertia"),
        lit(total_inertia).cast("bigint").alias("inertia"),
        lit(clustering.centroid_digests())
        .cast("array<string>")[col("cluster")]
        .alias("centroid_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with a match count per base rule and a digest of the base-rule spans."""
    spans = col("spans")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def count_spans(kind: str) -> Column:
        return count_where(spans, lambda span: span["kind"] == kind).alias(f"n_{kind}")

    base_spans = format_spans(
        F.filter(spans, lambda span: span["kind"].isin(base_kinds))
    )
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, base_kinds),
        sha2(base_spans, 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
