"""Streaming job that publishes listing responses as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwatch.jobs.ingest import publish_listings
from tickwatch.sources.topics import Topic
from tickwatch.streaming.runner import Checkpoint, start


def start_publishing(
    responses_df: DataFrame, checkpoint: Checkpoint, topic: Topic
) -> StreamingQuery:
    """Publish the quotes from each new response with at-least-once delivery.

    Topic writes are not transactional, so a crash mid-batch may publish that batch twice. The
    duplicates have the same event ids.
    """
    return start(
        responses_df,
        checkpoint,
        lambda batch_df, *_: publish_listings(batch_df, topic),
        staged=False,
    )
