"""Technical indicators over each symbol's full bar history, across days and without gap filling."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from candlemill.functions.prices import has_finite_prices, is_finite
from candlemill.operators.recurrence import DecayingSum, with_decaying_sums
from candlemill.operators.series import BAR_SERIES, Series, previous_value, count_before
from candlemill.schemas import BAR, BAR_KEY


def compute_bollinger_bands(
    bars: DataFrame,
    length: int = 20,
    num_stddevs: float = 2.0,
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Compute the moving average of ``length`` closes and bands ``num_stddevs`` standard deviations away.

    The average and both bands are null until a symbol has ``length`` bars.
    """

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "oldest": lag("close", length - 1).over(window),
            "mean": avg("close").over(frame),
            "deviation": stddev_pop("close").over(frame),
        }

    # When all closes are equal, use the close itself to avoid rounding error from the sum.
    mean = when(col("deviation") == 0, col("close")).otherwise(col("mean"))
    average = when(col("oldest").isNotNull(), mean)
    return series.look_around(
        _select_finite_closes(bars), length - 1, 0, rolling_stats
    ).select(
        *BAR_KEY,
        "close",
        average.alias("average"),
        (average + num_stddevs * col("deviation")).alias("upper_band"),
        (average - num_stddevs * col("deviation")).alias("lower_band"),
    )


def compute_macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    Each EMA is computed as its offset from the close, a decaying sum of price changes, so the
    MACD keeps its precision at any price level. An EMA of an EMA is a weighted sum of the two
    individual EMAs, which gives the signal line without a second pass over the bars.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError("the three spans must differ")
    decay = {span: 1 - 2 / (span + 1) for span in (fast, slow, signal)}
    offset = {span: col(f"lag_{span}") for span in decay}

    def smoothed_offset(span: int) -> Column:
        span_decay = decay[span]
        signal_decay = decay[signal]
        return (
            (1 - signal_decay) * span_decay * offset[span]
            - (1 - span_decay) * signal_decay * offset[signal]
        ) / (span_decay - signal_decay)

    change = coalesce(col("close") - col("previous_close"), lit(0.0))
    closes = series.look_back(
        _select_finite_closes(bars), previous_close=previous_value("close")
    )
    sums = {
        f"lag_{span}": DecayingSum(rate * change, rate) for span, rate in decay.items()
    }
    return with_decaying_sums(closes, series, **sums).select(
        *BAR_KEY,
        (col("close") - offset[fast]).alias(f"ema_{fast}"),
        (col("close") - offset[slow]).alias(f"ema_{slow}"),
        (offset[slow] - offset[fast]).alias("macd"),
        (smoothed_offset(slow) - smoothed_offset(fast)).alias("macd_signal"),
    )


def compute_rsi_and_atr(
    bars: DataFrame, length: int = 14, series: Series = BAR_SERIES
) -> DataFrame:
    """Compute the relative strength index (RSI) and average true range (ATR) with Wilder's smoothing.

    Both are null until a symbol has ``length`` price changes. RSI is also null while all changes are zero.
    """
    valid_bars = bars.filter(has_finite_prices()).select(
        *BAR_KEY, "high", "low", "close"
    )
    history = series.look_back(
        valid_bars, previous_close=previous_value("close"), changes=count_before()
    )
    decay = (length - 1) / length
    # Scale up the warm-up values to cancel their remaining decay, so that the smoothing is
    # seeded with their simple average.
    weight = F.pow(decay, least(col("changes") - length, lit(0))) / length

    def smoothed_max(*candidates: Column) -> DecayingSum:
        value = when(col("changes") > 0, greatest(*candidates) * weight).otherwise(0.0)
        return DecayingSum(value, decay)

    high, low, close, prev_close = map(col, ("high", "low", "close", "previous_close"))
    smoothed = with_decaying_sums(
        history,
        series,
        gain=smoothed_max(close - prev_close, lit(0.0)),
        loss=smoothed_max(prev_close - close, lit(0.0)),
        true_range=smoothed_max(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        ),
    )
    is_warmed_up = col("changes") >= length
    rsi = try_divide(100 * col("gain"), col("gain") + col("loss"))
    return smoothed.select(
        *BAR_KEY,
        when(is_warmed_up, rsi).alias("rsi"),
        when(is_warmed_up, col("true_range")).alias("atr"),
    )


def compute_heikin_ashi(bars: DataFrame, series: Series = BAR_SERIES) -> DataFrame:
    """Compute Heikin-Ashi candles: close is the OHLC mean, open is the previous candle's body midpoint."""
    mean_price = (col("open") + col("high") + col("low") + col("close")) / 4
    candles = bars.filter(has_finite_prices()).select(
        *BAR.names, mean_price.alias("ha_close")
    )
    history = series.look_back(candles, previous_close=previous_value("ha_close"))
    open_input = coalesce("previous_close", col("open") + col("close")) / 2
    return with_decaying_sums(
        history, series, ha_open=DecayingSum(open_input, 0.5)
    ).select(
        *BAR_KEY,
        "ha_open",
        greatest("high", "ha_open", "ha_close").alias("ha_high"),
        least("low", "ha_open", "ha_close").alias("ha_low"),
        "ha_close",
    )


def _select_finite_closes(bars: DataFrame) -> DataFrame:
    return bars.filter(is_finite("close")).select(*BAR_KEY, "close")
