"""Plans that run the streaming jobs to completion over a recorded feed.

Order-independent jobs stream the recorded files directly. Jobs that depend on arrival time
consume a replay of the lines in arrival order: they stop after each chunk and resume from their
checkpoint for the next one.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.tick_store import settle_archive
from candlemill.operators.bars import union_with_label
from candlemill.plans.common import (
    FEED_OHLC_SQL,
    FEED_SQL,
    POSITIVE_TICKS_SQL,
    TIMES_SQL,
    make_scratch_paths,
    create_stored_bar_table,
    create_tick_table,
)
from candlemill.plans.stored_bars import BAR_COLUMNS_SQL, COMPACTED_BARS_SQL, MERGED_SQL
from candlemill.schemas import BAR_KEY, TIMED_BAR
from candlemill.session import session_setting
from candlemill.sources.catalog import open_table
from candlemill.sources.external import External
from candlemill.sources.inputs import input_path, read_input, stream_input
from candlemill.sources.replay import Replay
from candlemill.streaming import (
    bursts,
    intake,
    merging,
    metrics,
    quotes,
    revisions,
    stateful,
)
from candlemill.streaming.drill import run_recovery_drill
from candlemill.streaming.publishing import start_publish_job
from candlemill.streaming.runtime import CATCH_UP, await_jobs
from candlemill.streaming.service import start_live_service
from candlemill.streaming.snapshot import start_snapshot_job

_Job = Callable[..., StreamingQuery]

_FEED_BARS_SQL = f"SELECT symbol, batch_time, {FEED_OHLC_SQL}, {TIMES_SQL} FROM feed"


def _run_to_completion(job: _Job, stream_df: DataFrame, **job_kwargs) -> None:
    """Run ``job`` until it has processed all available data in ``stream_df``."""
    spark = stream_df.sparkSession
    # The state store partition count is fixed at query start, and each commits files every batch.
    num_cores = spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.shuffle.partitions", num_cores):
        query = job(stream_df, interval=CATCH_UP, **job_kwargs)
    await_jobs(query)


def _run_and_read_result(
    job: _Job, stream_df: DataFrame, result: str, *others: str, **given
) -> DataFrame:
    """Run ``job`` to completion with scratch tables and read the table named ``result``."""
    job_kwargs = (
        make_scratch_paths(stream_df.sparkSession, result, *others, "checkpoint")
        | given
    )
    _run_to_completion(job, stream_df, **job_kwargs)
    return open_table(stream_df.sparkSession, job_kwargs[result]).read()


def _run_on_feed_files(
    spark: SparkSession, data_dir: str, job: _Job, *tables: str, **given
) -> DataFrame:
    """Run ``job`` on the recorded feed files and read the first table in ``tables``."""
    return _run_and_read_result(
        job, stream_input(spark, data_dir, "feed_lines"), *tables, **given
    )


def _run_on_replayed_feed(
    spark: SparkSession, data_dir: str, job: _Job, result: str, *others: str
) -> DataFrame:
    """Run ``job`` on the feed replayed in arrival order and read the table named ``result``."""
    paths = make_scratch_paths(spark, result, *others, "checkpoint")
    with Replay(read_input(spark, data_dir, "feed_lines")) as replay:
        for lines_df in replay:
            _run_to_completion(job, lines_df, **paths)
    return open_table(spark, paths[result]).read()


def stream_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive feed ticks and merge their minute bars into the bar table, with no lateness limit."""
    lines_df = stream_input(spark, data_dir, "feed_lines")
    bars_path = create_stored_bar_table(spark, data_dir)
    return _run_and_read_result(
        merging.start_merge_job,
        lines_df,
        "bars",
        "archive",
        "quarantine",
        bars=bars_path,
    )


FEED_MERGED_BARS_SQL = f"""
WITH {FEED_SQL}, fresh AS ({_FEED_BARS_SQL} GROUP BY ALL), {MERGED_SQL}
SELECT {BAR_COLUMNS_SQL} FROM merged
"""


def stream_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rolling snapshot of the last two minutes of bars and return the final snapshot."""
    tables = "snapshot", "quarantine"
    return _run_on_feed_files(
        spark, data_dir, start_snapshot_job, *tables, preview_rows=3
    )


LAST_SNAPSHOT_SQL = f"""
WITH {FEED_SQL} {_FEED_BARS_SQL}
WHERE batch_time > (SELECT max(received_at) FROM feed_lines) - INTERVAL 2 MINUTE GROUP BY ALL
"""


def stream_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive feed ticks and upsert minute bars, keeping each bar in state for three minutes."""
    return _run_on_replayed_feed(
        spark, data_dir, stateful.start_state_job, "bars", "archive", "quarantine"
    )


ON_TIME_BARS_SQL = f"WITH {FEED_SQL} {_FEED_BARS_SQL} WHERE NOT late GROUP BY ALL"


def live_socket_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live service on wall-clock time, with the recorded feed as its backlog.

    Returns the bar table. ``is_live`` flags the bars that have not yet expired from the snapshot.
    """
    root, checkpoint = make_scratch_paths(spark, "tables", "checkpoint").values()
    backlog_df = stream_input(spark, data_dir, "feed_lines")
    _run_to_completion(
        start_live_service, backlog_df, root=root, checkpoint=checkpoint, preview_rows=0
    )
    live_keys_df = (
        open_table(spark, f"{root}/snapshot")
        .read()
        .select(*BAR_KEY, lit(1).alias("is_live"))
    )
    bars_df = (
        open_table(spark, f"{root}/bars").read().join(live_keys_df, BAR_KEY, "left")
    )
    return bars_df.withColumn("is_live", isnotnull("is_live"))


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive feed ticks keyed by symbol and time, so resent lines are deduplicated."""
    return _run_on_feed_files(
        spark, data_dir, intake.start_archive_job, "archive", "quarantine"
    )


TICK_ARCHIVE_SQL = f"""
WITH {FEED_SQL} SELECT symbol, tx_time, arg_max(price, line_no) AS price FROM feed GROUP BY ALL
"""


def settle_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, upsert the archive into the tick table and return the updated table."""
    paths = make_scratch_paths(spark, "archive", "quarantine", "checkpoint")
    lines_df = stream_input(spark, data_dir, "feed_lines")
    ticks_path = create_tick_table(spark, data_dir)
    _run_to_completion(intake.start_archive_job, lines_df, **paths)
    settle_archive(spark, archive=paths["archive"], ticks=ticks_path)
    return open_table(spark, ticks_path).read()


SETTLED_TICKS_SQL = f"""
SELECT symbol, tx_time, coalesce(archived.price, ticks.price) AS price, volume, matched_by
FROM ticks FULL JOIN ({TICK_ARCHIVE_SQL}) AS archived USING (symbol, tx_time)
"""


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute bar exactly once, after it is finalized."""
    return _run_on_replayed_feed(
        spark, data_dir, stateful.start_closed_bars_job, "bars"
    )


CLOSED_BARS_SQL = f"""
WITH {FEED_SQL} {_FEED_BARS_SQL}
WHERE NOT late AND batch_time + INTERVAL 3 MINUTE < (SELECT max(received_at) FROM feed_lines)
GROUP BY ALL
"""


def stream_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a full revision of every bar that receives ticks in each 20-second arrival window."""
    return _run_on_replayed_feed(
        spark, data_dir, revisions.start_revision_job, "revisions"
    )


BAR_REVISIONS_SQL = f"""
WITH {FEED_SQL}, touched AS (
    SELECT DISTINCT symbol, batch_time,
        time_bucket(INTERVAL 20 SECOND, received_at) AS interval_start
    FROM feed WHERE NOT late
)
SELECT symbol, batch_time, interval_start,
    (row_number() OVER (PARTITION BY symbol, batch_time ORDER BY interval_start))::INT AS revision,
    {FEED_OHLC_SQL}, {TIMES_SQL}
FROM touched JOIN feed USING (symbol, batch_time)
WHERE NOT late AND received_at < interval_start + INTERVAL 20 SECOND
GROUP BY symbol, batch_time, interval_start
"""


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the ticks that arrive after their bar has expired to a side table."""
    return _run_on_feed_files(spark, data_dir, intake.start_late_tick_job, "late")


LATE_TICKS_SQL = f"""
WITH {FEED_SQL}
SELECT line_no, symbol, tx_time, price, batch_time,
    (epoch_us(received_at) - epoch_us(tx_time)) // 1000 AS delay_ms
FROM feed WHERE late
"""


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and line, tick, reject and late counts per 30-second arrival window."""
    return _run_on_feed_files(
        spark, data_dir, metrics.start_throughput_job, "metrics", disorder=None
    )


FEED_THROUGHPUT_SQL = f"""
WITH {FEED_SQL}
SELECT time_bucket(INTERVAL 30 SECOND, received_at) AS interval_start, count(*) AS line_count,
    count(*) - count(reason) AS tick_count, count(reason) AS reject_count,
    count(*) FILTER (late AND reason IS NULL) AS late_count, count(*) / 30 AS lines_per_second
FROM parsed GROUP BY ALL
"""


def stream_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of tick arrival delay per hour."""
    return _run_on_feed_files(
        spark, data_dir, metrics.start_delay_job, "metrics", disorder=None
    )


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a row when a symbol is inactive for 30 minutes after a run of at least ten ticks."""
    return _run_on_replayed_feed(spark, data_dir, metrics.start_silence_job, "silences")


SILENCES_SQL = f"""
WITH {FEED_SQL}, gaps AS (
    SELECT *, minute - lag(minute) OVER (PARTITION BY symbol ORDER BY minute) AS gap
    FROM (SELECT *, date_trunc('minute', received_at) AS minute FROM feed)
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 30 MINUTE)
        OVER (PARTITION BY symbol ORDER BY minute) AS spell
    FROM gaps
)
SELECT symbol, min(received_at) AS first_arrival, max(received_at) AS last_arrival,
    count(*) AS tick_count
FROM numbered GROUP BY symbol, spell
HAVING count(*) >= 10
    AND max(minute) + INTERVAL 30 MINUTE <= (SELECT max(received_at) FROM feed_lines)
"""


def stream_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute bars with tick counts across a graceful stop, a crash and a recovery replay."""
    paths = make_scratch_paths(spark, "bars", "checkpoint")
    run_recovery_drill(read_input(spark, data_dir, "feed_lines"), **paths)
    return open_table(spark, paths["bars"]).read()


COUNTED_FEED_BARS_SQL = f"""
WITH {FEED_SQL}
SELECT symbol, batch_time, {FEED_OHLC_SQL}, {TIMES_SQL}, count(*) AS tick_count
FROM feed GROUP BY ALL
"""


def stream_hour_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly and daily bars from the stream of partial minute bars."""
    paths = make_scratch_paths(spark, "hours", "days", "checkpoint")
    _run_to_completion(
        merging.start_roll_up_job,
        stream_input(spark, data_dir, "partial_bars"),
        **paths,
    )
    hourly_df, daily_df = (
        open_table(spark, paths[name]).read() for name in ("hours", "days")
    )
    return union_with_label({"hour": hourly_df, "day": daily_df})


HOUR_AND_DAY_BARS_SQL = """
SELECT granularity, symbol, date_trunc(granularity, p.batch_time) AS batch_time,
    first(open ORDER BY p.open_time, batch_id, p.batch_time) AS open,
    max(high) AS high, min(low) AS low,
    last(close ORDER BY p.close_time, batch_id, p.batch_time) AS close,
    min(p.open_time) AS open_time, max(p.close_time) AS close_time
FROM partial_bars AS p, (VALUES ('hour'), ('day')) AS periods(granularity) GROUP BY 1, 2, 3
"""


def publish_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bars and their updates to a catalog table and Parquet files, then read both back."""
    paths = make_scratch_paths(spark, "catalog", "files", "checkpoint")
    table_name = f"bars_{uuid4().hex}"
    targets = [
        str(External("table", table_name, {"path": paths["catalog"]})),
        str(External("format", "parquet", {"path": paths["files"]})),
    ]
    job_kwargs = {
        "bars": input_path(data_dir, "stored_bars"),
        "checkpoint": paths["checkpoint"],
    }
    partial_bars_df = stream_input(spark, data_dir, "partial_bars")
    _run_to_completion(
        start_publish_job, partial_bars_df, targets=targets, **job_kwargs
    )
    published_dfs = {
        "catalog": spark.table(table_name),
        "files": spark.read.parquet(paths["files"]),
    }
    return union_with_label(
        {target: df.select(TIMED_BAR.names) for target, df in published_dfs.items()},
        "target",
    )


PUBLISHED_BARS_SQL = f"""
SELECT * FROM (VALUES ('catalog'), ('files')) AS targets(target), ({COMPACTED_BARS_SQL})
"""


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest price and its change from the previous close in tick history."""
    lines_df = stream_input(spark, data_dir, "feed_lines")
    history_path = input_path(data_dir, "ticks")
    return _run_and_read_result(
        quotes.start_quote_job, lines_df, "board", history=history_path
    )


QUOTE_BOARD_SQL = f"""
WITH {FEED_SQL}, newest AS (
    SELECT *, date_trunc('day', tx_time) AS midnight FROM feed
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tx_time DESC, line_no DESC) = 1
)
SELECT n.symbol, n.tx_time, n.price, h.price AS previous_close,
    n.price / h.price - 1 AS price_change
FROM newest AS n
ASOF LEFT JOIN {POSITIVE_TICKS_SQL} AS h ON n.symbol = h.symbol AND midnight > h.tx_time
"""


def stream_sliding_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars over a five-minute window that slides every minute."""
    return _run_on_feed_files(spark, data_dir, merging.start_sliding_bars_job, "bars")


SLIDING_BARS_SQL = f"""
WITH {FEED_SQL}
SELECT symbol, batch_time - to_minutes(back) AS window_start, {FEED_OHLC_SQL},
    count(*) AS tick_count
FROM feed, range(5) AS steps(back) WHERE NOT late GROUP BY ALL
"""


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per trading burst (a session window with a one-minute inactivity gap)."""
    return _run_on_replayed_feed(spark, data_dir, bursts.start_burst_job, "bursts")


TRADING_BURSTS_SQL = f"""
WITH {FEED_SQL}, gaps AS (
    SELECT *, tx_time - lag(tx_time) OVER (PARTITION BY symbol ORDER BY tx_time, line_no) AS gap
    FROM feed WHERE NOT late
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND)
        OVER (PARTITION BY symbol ORDER BY tx_time, line_no) AS burst
    FROM gaps
)
SELECT symbol, {TIMES_SQL}, {FEED_OHLC_SQL}, count(*) AS tick_count
FROM numbered GROUP BY symbol, burst
"""


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a symbol's latest price changes by more than 5%."""
    return _run_on_replayed_feed(spark, data_dir, quotes.start_alert_job, "alerts")


PRICE_JUMP_ALERTS_SQL = f"""
WITH {FEED_SQL}, fresh AS (
    SELECT * FROM feed WHERE price > 0
    QUALIFY coalesce(tx_time > max(tx_time) OVER (
        PARTITION BY symbol ORDER BY received_at, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), changes AS (
    SELECT line_no, symbol, tx_time, price,
        lag(price) OVER (PARTITION BY symbol ORDER BY tx_time) AS previous_price
    FROM fresh
)
SELECT *, price / previous_price - 1 AS price_change FROM changes
WHERE abs(price_change) > 0.05::DOUBLE
"""
