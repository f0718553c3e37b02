"""Helpers for running streaming jobs one batch at a time and simulating crashes."""

from pathlib import Path

from casetide.sources.topics import FolderTopic
from casetide.streaming.runtime import StreamJob
from tests.builders import make_input_df


def run_batch(job: StreamJob, messages: list[dict]) -> list:
    """Publish ``messages``, run ``job`` once and return each query's last progress."""
    topic = FolderTopic(job.path("inbox"))
    topic.publish(make_input_df(job.spark, "case_messages", messages))
    stream_df = topic.subscribe(job.spark, job.checkpoint, "earliest")
    with job.running(stream_df, once=True) as queries:
        for query in queries:
            query.awaitTermination()
        return [query.lastProgress for query in queries]


def drop_last_commits(job: StreamJob) -> None:
    """Delete a stopped job's latest commits to simulate a crash after its last batch was written."""
    for commit_dir in Path(job.checkpoint).glob("*/commits"):
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
