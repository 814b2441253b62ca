"""Per-stage and end-to-end corpus pipeline tests. The low-quality documents and benchmark item are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from shopgrade.llm.runtime import store
from shopgrade.llm.tokens import Vocabulary
from tests.helpers import make_arrow_table, collect_rows
from tests.llm.corpus import (
    COLUMNS,
    make_corpus_df,
    document,
    replace_words,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_training_order import count_input_documents, decode_documents

BENCHMARK_ITEM = random_text("item", 25)
CLEAN_DOCS = [
    document(
        doc_id, random_text(doc_id, 300), lang=None, source="a" if doc_id < 30 else None
    )
    for doc_id in range(60)
]
LOW_QUALITY_DOCS = [
    document(doc_id, random_text(doc_id, 300).upper().replace(" ", "!! "))
    for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    document(200, CLEAN_DOCS[1]["text"]),
    document(201, replace_words(CLEAN_DOCS[2]["text"], {9})),
    document(None, BENCHMARK_ITEM),
]
CONTAMINATED_DOC = document(
    300, f"{random_text(300, 100_000)} {BENCHMARK_ITEM} {random_text(301, 150)}"
)


def write_tables(data_dir, labels=(), benchmark=()):
    pq.write_table(make_arrow_table(COLUMNS, []), data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [
        (row["doc_id"], int(row in CLEAN_DOCS))
        for row in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    input_dir = write_tables(tmp_path, labels, [(0, BENCHMARK_ITEM)])
    blank_docs = [document(400, None), document(401, "")]
    df = input_df = with_conflicting_columns(
        make_corpus_df(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                *blank_docs,
            ],
        )
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = store(stage(spark, df, input_dir))
        stage_outputs.append(collect_rows(df))
    quality_filtered, deduplicated, decontaminated, mixed, sequences = stage_outputs

    assert (
        count_doc_ids(quality_filtered),
        count_doc_ids(deduplicated),
        count_doc_ids(decontaminated),
    ) == (
        count_doc_ids([*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC]),
        count_doc_ids([*CLEAN_DOCS, CONTAMINATED_DOC]),
        count_doc_ids(CLEAN_DOCS),
    )
    words_per_source = Counter(
        row["source"] for row in mixed for _ in row["text"].split()
    )
    assert dict(words_per_source) == {"a": 6000, None: 12_000}
    assert all(
        row["n_chars"] == len(row["text"])
        and row["text"] in CLEAN_DOCS[row["doc_id"]]["text"]
        for row in mixed
    )
    assert decode_documents(
        sequences, Vocabulary.load().encoding()
    ) == count_input_documents(mixed)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()


def test_sample_corpus_sequences_match_source_text_and_exclude_benchmark_items(
    spark, data_dir
):
    decoded = decode_documents(
        collect_rows(corpus_pipeline.run(spark, data_dir)), Vocabulary.load().encoding()
    )
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    benchmark_items = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    assert len(decoded) > len(texts_by_id) / 3
    assert all(
        text in texts_by_id[doc_id]
        and not any(item in text for item in benchmark_items)
        for doc_id, text in decoded
    )
