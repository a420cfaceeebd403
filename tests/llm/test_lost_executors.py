"""Test that results are recomputed identically after all executor state is lost."""

import pytest

from playmart.llm import kneser_ney, queries
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    data_dir,
    lose_executor_state,
    settings,
)


def perplexities(spark, folder):
    docs = queries.read_table(spark, folder, "documents").repartition(3)
    return kneser_ney.compute_perplexity(
        kneser_ney.train_model(docs, shard_words=(10_000, 10_000)), docs
    )


@pytest.mark.parametrize(
    "query", [perplexities, queries.document_shards, queries.packed_documents]
)
def test_result_is_unchanged_after_executor_state_loss(spark, query):
    with settings(spark, NO_BROADCASTS):
        result_df = query(spark, data_dir("sf0.001"))
        expected = result_df.collect()
        lose_executor_state(spark)
        assert_same_rows(result_df.collect(), expected)
