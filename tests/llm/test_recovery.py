"""Tests that reports return the same rows when some shuffle output is lost and recomputed."""

import pytest

from spokecast.llm import queries


def drop_first_map_outputs(spark, first_shuffle_id):
    """Simulate executor loss by unregistering one map output per shuffle from ``first_shuffle_id`` on."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_ids = range(first_shuffle_id, spark._jsc.sc().newShuffleId())
    for shuffle_id in (
        registered_ids := list(filter(tracker.containsShuffle, shuffle_ids))
    ):
        for status in list(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())[
            :1
        ]:
            tracker.unregisterMapOutput(shuffle_id, 0, status.location())
    return len(registered_ids)


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (queries.language_model_scores, "documents.parquet"),
        (queries.source_divergence, "documents.parquet"),
        (queries.rendered_conversations, "conversations.parquet"),
        (queries.archived_pages, "pages.parquet"),
    ],
)
def test_results_are_unchanged_after_map_task_recomputation(
    spark, sample_dir, tmp_path, report, table
):
    spark.read.parquet(f"{sample_dir}/{table}").repartition(3).write.parquet(
        f"{tmp_path}/{table}"
    )
    result_df = report(spark, str(tmp_path))
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    expected = sorted(result_df.collect())
    assert drop_first_map_outputs(spark, first_shuffle_id)
    assert sorted(result_df.collect()) == expected
