"""Recovery drill: replay a recorded feed to verify exactly-once writes on a cluster's storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from candlemill.sources.replay import Replay
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.merging import start_counted_bars_job
from candlemill.streaming.runtime import CATCH_UP, await_jobs


class InjectedFailure(RuntimeError):
    """Raised by the drill to simulate a crash."""


def run_recovery_drill(
    recorded_lines: DataFrame, *, bars: str, checkpoint: str
) -> list[int]:
    """Build bars with tick counts from recorded feed lines in three runs of the same job.

    The first run stops cleanly with input remaining. The second crashes after a batch is written
    but before it is committed to the checkpoint. The third replays that batch and finishes.
    Returns the IDs of the failed batches: exactly one, unless the feed is too short.
    """
    failed_batch_ids: list[int] = []

    def inject_failure(batch: MicroBatch) -> None:
        failed_batch_ids.append(batch.number)
        raise InjectedFailure(
            f"recovery drill: crashing on purpose after batch {batch.number}"
        )

    def run_job(lines: DataFrame, **options) -> None:
        query = start_counted_bars_job(
            lines, bars=bars, checkpoint=checkpoint, interval=CATCH_UP, **options
        )
        await_jobs(query)

    with Replay(recorded_lines, least_parts=3) as replay:
        run_job(replay.release(1))
        try:
            run_job(replay.release(1), after_write=inject_failure)
        except StreamingQueryException:
            if not failed_batch_ids:
                raise
        run_job(replay.release())
    return failed_batch_ids
