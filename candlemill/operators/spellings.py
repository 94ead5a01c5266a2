"""Detection of symbols that are likely spelling variants of the same instrument.

Symbols are matched exactly everywhere else, so an extra space or a lowercase letter silently splits
some of an instrument's ticks into separate bars.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, min_by, pandas_udf, struct

from candlemill.operators.arrow_tasks import register_pickle_by_value
from candlemill.schemas import STRING
from candlemill.sources.scratch import materialize


def find_symbol_variants(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Find symbols differing from ``usual_symbol`` only in case, space padding or Unicode form.

    The canonical spelling is the one with the most ticks, with ties going to the first in code
    point order. Each variant is returned with its tick counts in the history and the feed.
    """
    occurrences = history.select("symbol", lit(False).alias("from_feed")).union(
        feed.select("symbol", lit(True))
    )
    tick_counts = occurrences.groupBy("symbol").agg(
        count_if(~col("from_feed")).alias("history_ticks"),
        count_if("from_feed").alias("feed_ticks"),
    )
    normalized_symbol = pandas_udf(_normalize_symbols, STRING)("symbol")
    variants = materialize(
        tick_counts.withColumn("plain", normalized_symbol), "spellings"
    )
    sort_key = struct(-(col("history_ticks") + col("feed_ticks")), "symbol")
    canonical = variants.groupBy("plain").agg(
        min_by("symbol", sort_key).alias("usual_symbol")
    )
    return (
        variants.join(canonical, "plain")
        .filter(col("symbol") != col("usual_symbol"))
        .select("symbol", "usual_symbol", "history_ticks", "feed_ticks")
    )


def _normalize_symbols(symbols: pd.Series) -> pd.Series:
    return symbols.str.strip(" ").str.normalize("NFC").str.lower()


register_pickle_by_value(__name__)
