"""Plans for maintaining and querying the stored minute bar table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.periods import DAY, utc_date
from candlemill.jobs import bar_store
from candlemill.jobs.bar_tables import roll_up_stored_bars
from candlemill.jobs.tables import read_table
from candlemill.jobs.text_files import export_table, restore_bars
from candlemill.operators.bars import (
    build_feed_bars,
    fill_gaps,
    union_with_label,
    get_recent_bars,
)
from candlemill.operators.feed import is_late, filter_late_ticks, parse_ticks
from candlemill.operators.merge import fold_partials
from candlemill.operators.splits import adjust_for_splits
from candlemill.plans.common import (
    FEED_OHLC_SQL,
    FEED_SQL,
    FINITE_BARS_SQL,
    FINITE_TICKS_SQL,
    OHLC_SQL,
    TIMES_SQL,
    make_scratch_paths,
    create_stored_bar_table,
)
from candlemill.schemas import TIMED_BAR
from candlemill.session import cached, run_concurrently
from candlemill.sources import catalog
from candlemill.sources.catalog import open_table
from candlemill.sources.exports import read_csv_export
from candlemill.sources.inputs import input_path, read_input
from candlemill.sources.table import Table

BAR_COLUMNS_SQL = ", ".join(TIMED_BAR.names)

# Defines the ``merged`` CTE, which merges the bars in ``fresh`` with ``stored_bars``.
MERGED_SQL = """
merged AS (
    SELECT symbol, batch_time,
        n.symbol IS NULL OR coalesce(s.open_time < n.open_time, false) AS keeps_open,
        n.symbol IS NULL OR coalesce(s.close_time > n.close_time, false) AS keeps_close,
        if(keeps_open, s.open, n.open) AS open,
        greatest(s.high, n.high) AS high, least(s.low, n.low) AS low,
        if(keeps_close, s.close, n.close) AS close,
        if(keeps_open, s.open_time, n.open_time) AS open_time,
        if(keeps_close, s.close_time, n.close_time) AS close_time
    FROM fresh AS n FULL JOIN stored_bars AS s USING (symbol, batch_time)
)"""


def fold_partial_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate partial bars into complete bars, regardless of micro-batch order or replays."""
    return fold_partials(read_input(spark, data_dir, "partial_bars"))


MERGED_PARTIAL_BARS_SQL = """
SELECT symbol, batch_time,
    first(p.open ORDER BY p.open_time, batch_id) AS open, max(high) AS high, min(low) AS low,
    last(p.close ORDER BY p.close_time, batch_id) AS close,
    min(p.open_time) AS open_time, max(p.close_time) AS close_time,
    count(DISTINCT batch_id) AS batches
FROM partial_bars AS p GROUP BY symbol, batch_time
"""


def merge_touched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial bars into the bar table and return each affected bar with its merge action."""
    log_path = input_path(data_dir, "partial_bars")
    bars_path = create_stored_bar_table(spark, data_dir)
    return bar_store.merge_partial_bars(spark, log=log_path, bars=bars_path)


TOUCHED_BARS_SQL = f"""
WITH fresh AS ({MERGED_PARTIAL_BARS_SQL}), {MERGED_SQL}, touched AS (
    SELECT {BAR_COLUMNS_SQL} FROM merged SEMI JOIN fresh USING (symbol, batch_time)
), changed AS (
    SELECT * FROM touched EXCEPT SELECT {BAR_COLUMNS_SQL} FROM stored_bars
)
SELECT *, 'unchanged' AS action FROM touched ANTI JOIN changed USING (symbol, batch_time)
UNION ALL SELECT *, 'update' FROM changed SEMI JOIN stored_bars USING (symbol, batch_time)
UNION ALL SELECT *, 'insert' FROM changed ANTI JOIN stored_bars USING (symbol, batch_time)
"""


def compact_bar_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the partial and stored bars into a single new table version and return it."""
    bars_path = create_stored_bar_table(spark, data_dir)
    bar_store.compact_log(
        spark, log=input_path(data_dir, "partial_bars"), bars=bars_path
    )
    return open_table(spark, bars_path).read()


COMPACTED_BARS_SQL = f"""
WITH fresh AS ({MERGED_PARTIAL_BARS_SQL}), {MERGED_SQL} SELECT {BAR_COLUMNS_SQL} FROM merged
"""


def expire_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a snapshot of the last two minutes of stored bars."""
    bars_path = input_path(data_dir, "stored_bars")
    return bar_store.cut_snapshot(
        spark, bars=bars_path, **make_scratch_paths(spark, "snapshot")
    )


LIVE_STORED_BARS_SQL = f"""
SELECT {BAR_COLUMNS_SQL} FROM stored_bars
WHERE batch_time > (SELECT max(batch_time) FROM stored_bars) - INTERVAL 2 MINUTE
"""


def roll_up_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored minute bars into hourly and daily tables and return their rows."""
    source_path = input_path(data_dir, "stored_bars")
    return roll_up_stored_bars(
        spark, source=source_path, **make_scratch_paths(spark, "target")
    )


ROLLED_UP_BARS_SQL = f"""
SELECT granularity, symbol, date_trunc(granularity, b.batch_time) AS batch_time,
    first(open ORDER BY b.batch_time) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY b.batch_time) AS close,
    first(open_time ORDER BY b.batch_time) AS open_time,
    last(close_time ORDER BY b.batch_time) AS close_time, count(*) AS minute_bars
FROM {FINITE_BARS_SQL} AS b, (VALUES ('hour'), ('day')) AS periods(granularity) GROUP BY 1, 2, 3
"""


def backfill_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored bars from the last seven days of ticks and return the full table."""
    bars_path, latest_row = run_concurrently(
        spark,
        lambda: create_stored_bar_table(spark, data_dir),
        read_input(spark, data_dir, "ticks")
        .agg(utc_date(F.max("tx_time")).alias("day"))
        .first,
    )
    if latest_row.day:
        date_range = {"first_day": latest_row.day - 6 * DAY, "last_day": latest_row.day}
        bar_store.backfill_bars(
            spark, ticks=input_path(data_dir, "ticks"), bars=bars_path, **date_range
        )
    return open_table(spark, bars_path).read()


BACKFILLED_BARS_SQL = f"""
WITH days AS (
    SELECT last_day - back::INT AS day
    FROM (SELECT max(tx_time)::DATE AS last_day FROM ticks), range(7) AS steps(back)
)
SELECT {BAR_COLUMNS_SQL} FROM stored_bars ANTI JOIN days ON batch_time::DATE = day
UNION ALL
SELECT symbol, date_trunc('minute', tx_time), {OHLC_SQL}, {TIMES_SQL}
FROM {FINITE_TICKS_SQL} SEMI JOIN days ON tx_time::DATE = day GROUP BY ALL
"""


def repair_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from on-time ticks, merge in the late ticks and return the changed bars."""
    paths = make_scratch_paths(spark, "bars", "late")
    bars_table = Table(spark, paths["bars"], catalog.MINUTE_BARS)
    late_ticks_table = Table(spark, paths["late"], catalog.LATE_TICKS)
    with cached(parse_ticks(read_input(spark, data_dir, "feed_lines"))) as ticks_df:
        run_concurrently(
            spark,
            lambda: bars_table.upsert(build_feed_bars(ticks_df.filter(~is_late()))),
            lambda: late_ticks_table.upsert(filter_late_ticks(ticks_df)),
        )
    return bar_store.repair_late_ticks(spark, **paths)


REPAIRED_BARS_SQL = f"""
WITH {FEED_SQL}, live AS (
    SELECT symbol, batch_time, {FEED_OHLC_SQL}, {TIMES_SQL} FROM feed WHERE NOT late GROUP BY ALL
), changed AS (
    SELECT symbol, batch_time, {FEED_OHLC_SQL}, {TIMES_SQL} FROM feed GROUP BY ALL
    EXCEPT SELECT * FROM live
)
SELECT * FROM changed JOIN (
    SELECT symbol, batch_time, count(*) FILTER (late) AS late_count,
        if(bool_and(late), 'insert', 'update') AS action
    FROM feed GROUP BY ALL
) USING (symbol, batch_time)
"""


def export_bars_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored bars as CSV files with a header and read the export back."""
    paths = make_scratch_paths(spark, "folder")
    export_table(spark, table=input_path(data_dir, "stored_bars"), **paths)
    return read_csv_export(spark, paths["folder"], TIMED_BAR)


ALL_STORED_BARS_SQL = f"SELECT {BAR_COLUMNS_SQL} FROM stored_bars"


def restore_bars_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a bar table from overlapping CSV exports, quarantining malformed lines."""
    lines_path = input_path(data_dir, "bar_csv_lines")
    return restore_bars(
        spark, lines=lines_path, **make_scratch_paths(spark, "bars", "rejects")
    )


RESTORED_BARS_SQL = r"""
WITH split AS (
    SELECT row_no, [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM bar_csv_lines WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){8}')
), typed AS (
    SELECT *, [
        if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
        FOR field IN fields[3:6]
    ] AS prices, [
        if(regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\+0000')
            AND field[:4] <> '0000', try_strptime(field[:23], '%Y-%m-%d %H:%M:%S.%g'), NULL)
        FOR field IN [fields[2], fields[7], fields[8]]
    ]::TIMESTAMPTZ[] AS times
    FROM split
)
SELECT fields[1] AS symbol, times[1] AS batch_time, prices[1] AS open, prices[2] AS high,
    prices[3] AS low, prices[4] AS close, times[2] AS open_time, times[3] AS close_time
FROM typed
WHERE symbol IS NOT NULL AND batch_time IS NOT NULL
    AND list_count(fields) = 1 + list_count(prices) + list_count(times)
QUALIFY row_no = max(row_no) OVER (PARTITION BY symbol, batch_time)
"""


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular minute series, forward-filling minutes without trades from the last close."""
    return fill_gaps(read_input(spark, data_dir, "stored_bars"))


GAP_FILLED_BARS_SQL = f"""
WITH bars AS (
    SELECT * FROM {FINITE_BARS_SQL} WHERE batch_time = date_trunc('minute', batch_time)
), minutes AS (
    SELECT symbol,
        unnest(generate_series(min(batch_time), max(batch_time), INTERVAL 1 MINUTE)) AS start
    FROM bars GROUP BY symbol, batch_time::DATE
), carried AS (
    SELECT b.*, start, start > batch_time AS is_filled
    FROM minutes AS m ASOF JOIN bars AS b ON m.symbol = b.symbol AND start >= batch_time
)
SELECT symbol, start AS batch_time, if(is_filled, close, open) AS open,
    if(is_filled, close, high) AS high, if(is_filled, close, low) AS low, close, is_filled
FROM carried
"""


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 minute bars per symbol, for charting."""
    return get_recent_bars(read_input(spark, data_dir, "stored_bars"))


RECENT_BARS_SQL = f"""
SELECT symbol, batch_time, open, high, low, close,
    (row_number() OVER (PARTITION BY symbol ORDER BY batch_time DESC))::INT AS recency
FROM {FINITE_BARS_SQL} QUALIFY recency <= 60
"""


def read_bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three typical queries: four days of a symbol, its full history, and all recent bars."""

    def make_march_timestamp(day: int, hour: int) -> datetime:
        return datetime(2024, 3, day, hour, tzinfo=UTC)

    requests = {
        "chart": {
            "symbols": ["QJQ"],
            "start": make_march_timestamp(11, 12),
            "end": make_march_timestamp(15, 12),
        },
        "history": {"symbols": ["QJQ"]},
        "market": {"start": make_march_timestamp(28, 16)},
    }
    bars_df = read_input(spark, data_dir, "stored_bars")
    results = {
        name: read_table(spark, table=bars_df, **filters)
        for name, filters in requests.items()
    }
    return union_with_label(results, "request")


REQUESTED_BARS_SQL = f"""
SELECT request, {BAR_COLUMNS_SQL}
FROM stored_bars, (VALUES ('chart'), ('history'), ('market')) AS requests(request)
WHERE CASE request
    WHEN 'market' THEN batch_time >= '2024-03-28 16:00:00'
    WHEN 'history' THEN symbol = 'QJQ'
    ELSE symbol = 'QJQ'
        AND batch_time >= '2024-03-11 12:00:00' AND batch_time < '2024-03-15 12:00:00'
END
"""


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical daily bars with prices adjusted for all subsequent stock splits."""
    bars_df = read_input(spark, data_dir, "unadjusted_bars")
    return adjust_for_splits(bars_df, read_input(spark, data_dir, "corporate_actions"))


ADJUSTED_BARS_SQL = """
WITH splits AS (
    SELECT symbol, effective_date, last(ratio ORDER BY action_id) AS ratio FROM corporate_actions
    WHERE isfinite(ratio) AND ratio > 0
        AND effective_date <= (SELECT max(batch_time)::DATE FROM unadjusted_bars)
    GROUP BY ALL
), factors AS (
    SELECT b.symbol, batch_time, coalesce(product(ratio ORDER BY effective_date), 1) AS split_factor
    FROM unadjusted_bars AS b
    LEFT JOIN splits AS s ON b.symbol = s.symbol AND effective_date > batch_time::DATE
    GROUP BY ALL
)
SELECT symbol, batch_time, open / split_factor AS open, high / split_factor AS high,
    low / split_factor AS low, close / split_factor AS close, split_factor
FROM unadjusted_bars JOIN factors USING (symbol, batch_time)
"""
