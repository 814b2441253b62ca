"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS)).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark):
    return make_corpus_df(spark, [])
