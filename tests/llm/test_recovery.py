"""Test that queries recover from lost shuffle output, as happens after an executor failure."""

import pytest

from carelens.llm import queries
from tests.llm.corpora import assert_same_rows


def simulate_shuffle_loss(spark):
    """Unregister every other map output of each completed shuffle and return the number removed."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    n_removed = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        n_available = shuffle.numAvailableMapOutputs()
        if n_available == len(shuffle.mapStatuses()):
            for map_index in range(0, n_available, 2):
                shuffle.removeMapOutput(map_index, shuffle_server_id)
            n_removed += n_available - shuffle.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return n_removed


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.quality_rule_report,
        queries.perplexity_report,
        queries.archived_pages,
        queries.repeated_passage_report,
        queries.url_verdicts,
        queries.stored_tokens,
        queries.near_duplicate_classes,
        queries.language_predictions,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, tiny, query):
    simulate_shuffle_loss(spark)
    result_df = query(spark, tiny)
    expected = result_df.collect()
    assert expected and simulate_shuffle_loss(spark)
    assert_same_rows(result_df, expected)
