"""Tests that token IDs match the reference tokenizer and that token shards round-trip exactly."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopgrade.llm.runs import run_sequence_packing
from shopgrade.llm.tokens import Vocabulary
from shopgrade.llm.training_order import TokenShards, write_training_order
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    random_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return vocabulary.encoding()


def decode_documents(sequences, encoding):
    """Unshuffle and decode sequences into (doc_id, text) counts, using the ID indexed for each text's last token."""
    document_counts, token_buffer = Counter(), []
    for row in sorted(sequences, key=lambda row: row["sequence"]):
        segments = np.split(row["token_ids"][: row["n_tokens"]], row["doc_starts"][1:])
        for doc_id, token_ids in zip(row["doc_ids"], segments, strict=True):
            token_buffer += token_ids.tolist()
            if token_buffer[-1] == encoding.n_vocab:
                document_counts[doc_id, encoding.decode(token_buffer[:-1])] += 1
                token_buffer = []
    return document_counts


def count_input_documents(rows):
    return Counter((row["doc_id"], row["text"] or "") for row in rows)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("as'1.éà漢😀  \n\t\x1c\x85  ", max_size=30), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encoding, texts):
    packed = vocabulary.encode(pa.array(texts)).to_pylist()
    expected = [
        [*encoding.encode_ordinary(text), vocabulary.end_of_text] for text in texts
    ]
    assert [
        np.frombuffer(token_ids, vocabulary.dtype).tolist() for token_ids in packed
    ] == expected


def test_edge_case_rows_round_trip(spark, odd, vocabulary, encoding, tmp_path):
    shards = write_training_order(
        odd, str(tmp_path), vocabulary, sequence_length=1000, sequences_per_shard=200
    )
    assert decode_documents(
        collect_rows(shards.read(spark)), encoding
    ) == count_input_documents(EDGE_CASE_ROWS)


def test_shards_have_fixed_stride_and_resume_from_any_slot(spark, vocabulary, tmp_path):
    rows = make_documents([random_text(seed, 30) for seed in range(40)])
    write_training_order(
        make_corpus_df(spark, rows), str(tmp_path / "a"), vocabulary, 16, 50
    )
    shards = TokenShards.open(str(tmp_path / "a"))
    files = sorted((tmp_path / "a").glob("*.bin"))
    stored_sequences = np.concatenate(
        [np.fromfile(file, "<u2") for file in files]
    ).reshape(shards.sequences, 16)
    assert {file.stat().st_size for file in files[:-1]} == {50 * 16 * 2}
    assert np.array_equal(
        np.vstack([token_ids for _, token_ids in shards.batches(73)]),
        stored_sequences[73:],
    )

    resumed_rows = collect_rows(shards.read(spark, first_slot=73))
    assert [row["token_ids"] for row in resumed_rows] == stored_sequences[73:].tolist()
    assert (
        abs(
            np.corrcoef(
                [(row["slot"], row["sequence"]) for row in resumed_rows], rowvar=False
            )[0, 1]
        )
        < 0.25
    )

    write_training_order(
        make_corpus_df(spark, rows[::-1]).repartition(3),
        str(tmp_path / "b"),
        vocabulary,
        16,
        50,
        passes=1,
    )
    assert [(tmp_path / "b" / file.name).read_bytes() for file in files] == [
        file.read_bytes() for file in files
    ]


def test_empty_table_writes_manifest_and_rejects_overwrite(
    spark, empty, vocabulary, tmp_path
):
    assert write_training_order(empty, str(tmp_path), vocabulary).read(spark).isEmpty()
    assert list(TokenShards.open(str(tmp_path)).batches()) == []
    with pytest.raises(FileExistsError):
        write_training_order(empty, str(tmp_path), vocabulary)


def test_sample_corpus_round_trip(spark, data_dir, encoding):
    sequences = collect_rows(run_sequence_packing(spark, data_dir))
    assert decode_documents(sequences, encoding) == count_input_documents(
        read_table_rows(data_dir, "documents")
    )
