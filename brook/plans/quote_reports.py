"""Reports over daily quote text lines (table ``quote_lines``), the whole table as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators import quotes as ops
from brook.session import new_run_dir
from brook.sources.tables import read_table

TICKER = "XAAAB"
HIGH_VOLUME = 100_000_000


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines")


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_quotes(quote_lines(spark, data_dir))


def parse_with_quarantine(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Valid quotes of ``lines``, with malformed lines set aside, reading and parsing the lines once.

    Every line is classified once and written once to ``out_dir`` split by ``outcome``: ``valid``
    rows hold the typed quote columns, ``quarantine`` rows hold the trimmed line and its reason
    (headers and empty lines are skipped). Returns the valid quotes as read back.
    """
    classified = ops.classify_quote_lines(lines).where(~F.col("kind").isin("header", "empty"))
    valid = F.col("kind") == "valid"
    outcomes = classified.select(
        *[F.when(valid, F.col(c)).alias(c) for c in ops.QUOTE_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"),
        F.when(~valid, F.col("kind")).alias("reason"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return spark.read.schema(outcomes.schema).parquet(out_dir).where(F.col("outcome") == "valid").select(*ops.QUOTE_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines ``parse_with_quarantine`` set aside: ``line, reason``."""
    schema = "line string, reason string, outcome string"
    return spark.read.schema(schema).parquet(out_dir).where(F.col("outcome") == "quarantine").select("line", "reason")


def quote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_with_quarantine(spark, quote_lines(spark, data_dir), new_run_dir(spark, "quote_parse"))


def quote_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.malformed_quote_lines(quote_lines(spark, data_dir))


def quotes_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quotes_per_ticker(valid_quotes(spark, data_dir))


def volume_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.volume_per_date(valid_quotes(spark, data_dir))


def quotes_for_ticker(spark: SparkSession, data_dir: str, ticker: str = TICKER) -> DataFrame:
    return ops.filter_ticker(valid_quotes(spark, data_dir), ticker)


def quotes_high_volume(spark: SparkSession, data_dir: str, above: int = HIGH_VOLUME) -> DataFrame:
    return ops.filter_volume(valid_quotes(spark, data_dir), above)


def quote_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily prices per ticker with daily return and 20-day moving average."""
    return ops.price_history(valid_quotes(spark, data_dir))


def quote_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per ticker and month, with the return since the month before."""
    return ops.monthly_bars(valid_quotes(spark, data_dir))


# The line classification in DuckDB SQL.
_CLASSIFIED = r"""
(SELECT line, f,
   CASE WHEN line = 'Ticker,Date,Open,High,Low,Close,Adj Close,Volume' THEN 'header'
        WHEN line = '' THEN 'empty'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[1] <> '' AND try_strptime(f[2], '%Y.%-m.%-d') IS NOT NULL
         AND regexp_full_match(f[3], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[4], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[5], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[6], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         AND regexp_full_match(f[7], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
         AND try_cast(f[8] AS BIGINT) IS NOT NULL AND regexp_full_match(f[8], '[+-]?[0-9]+')
        THEN 'valid' ELSE 'bad_value' END AS kind
 FROM (SELECT line, string_split(line, ',') AS f
       FROM (SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM quote_lines)))
"""

_VALID = f"""
(SELECT f[1] AS ticker, CAST(strptime(f[2], '%Y.%-m.%-d') AS DATE) AS date,
        CAST(f[3] AS DOUBLE) AS open, CAST(f[4] AS DOUBLE) AS high, CAST(f[5] AS DOUBLE) AS low,
        CAST(f[6] AS DOUBLE) AS close, CAST(f[7] AS DOUBLE) AS adj_close, CAST(f[8] AS BIGINT) AS volume
 FROM {_CLASSIFIED} WHERE kind = 'valid')
"""

QUOTE_PARSE_SQL = f"SELECT * FROM {_VALID}"
QUOTE_MALFORMED_LINES_SQL = f"SELECT line, kind AS reason FROM {_CLASSIFIED} WHERE kind IN ('field_count', 'bad_value')"
QUOTES_PER_TICKER_SQL = f"SELECT ticker, count(*) AS quote_count FROM {_VALID} GROUP BY ticker"
VOLUME_PER_DATE_SQL = f"SELECT date, CAST(sum(volume) AS BIGINT) AS total_volume FROM {_VALID} GROUP BY date"
QUOTES_FOR_TICKER_SQL = f"SELECT * FROM {_VALID} WHERE ticker = 'XAAAB'"
QUOTES_HIGH_VOLUME_SQL = f"SELECT * FROM {_VALID} WHERE volume > 100000000"
QUOTE_PRICE_HISTORY_SQL = f"""
WITH p AS (SELECT ticker, date, min(adj_close) AS adj_close FROM (SELECT DISTINCT * FROM {_VALID})
           GROUP BY ticker, date HAVING count(*) = 1)
SELECT ticker, date, adj_close,
       CASE WHEN lag(adj_close) OVER w <> 0 THEN adj_close / lag(adj_close) OVER w - 1 END AS daily_return,
       avg(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING) AS moving_average
FROM p WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""
QUOTE_MONTHLY_BARS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {_VALID}), q AS (SELECT *, count(*) OVER (PARTITION BY ticker, date) AS n FROM d),
b AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS trading_days, arg_min(open, date) AS open, max(high) AS high,
             min(low) AS low, arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, arg_max(adj_close, date) AS a
      FROM q WHERE n = 1 GROUP BY ALL)
SELECT ticker, month, trading_days, open, high, low, close, volume, a / nullif(lag(a) OVER (PARTITION BY ticker ORDER BY month), 0) - 1 AS monthly_return
FROM b
"""
