"""Daily stock quotes from CSV text lines: parsing, quarantine and per-ticker/per-date summaries.

Lines look like ``Ticker,Date,Open,High,Low,Close,Adj Close,Volume`` with unpadded dates
(``2025.1.3``). Producers repeat the header at the top of every file, send narrow lines and empty
fields, and end lines with carriage returns. ``classify_quote_lines`` labels every line once, so
valid rows, the quarantine and the skipped lines always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.functions.text import field, full_match, split_exact, strip_ws
from brook.functions.times import QUOTE_DATE, parse_date

# The header line every quote file starts with.
QUOTE_HEADER = "Ticker,Date,Open,High,Low,Close,Adj Close,Volume"
QUOTE_FIELD_COUNT = 8

# A decimal number as written by the producer: sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
WHOLE_PATTERN = r"[+-]?[0-9]+"

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
QUOTE_COLUMNS = ["ticker", "date", *PRICE_COLUMNS, "volume"]


def classify_quote_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every line with ``line`` (trimmed), ``kind`` and the parsed quote columns.

    ``kind`` is one of ``header``, ``empty``, ``valid``, ``field_count`` (not exactly eight
    comma-separated fields) or ``bad_value`` (eight fields, but an empty ticker, a date that is not
    ``yyyy.M.d``, a price that is not a number or a volume that is not a whole number).
    """
    line = strip_ws(F.col(column))
    staged = lines.select(line.alias("line")).withColumn("_f", split_exact("line", ","))
    ticker = field("_f", 0)
    date = parse_date(field("_f", 1), QUOTE_DATE)
    prices = [field("_f", 2 + i) for i in range(len(PRICE_COLUMNS))]
    volume_text = field("_f", 7)
    volume = F.when(full_match(volume_text, WHOLE_PATTERN), volume_text.try_cast("long"))
    price_values = [F.when(full_match(p, NUMBER_PATTERN), p.try_cast("double")) for p in prices]
    values_ok = (ticker != "") & date.isNotNull() & volume.isNotNull()
    for p in price_values:
        values_ok = values_ok & p.isNotNull()
    kind = (
        F.when(F.col("line") == QUOTE_HEADER, "header")
        .when(F.col("line") == "", "empty")
        .when(F.size("_f") != QUOTE_FIELD_COUNT, "field_count")
        .when(values_ok, "valid")
        .otherwise("bad_value")
    )
    row = F.struct(
        "line",
        kind.alias("kind"),
        ticker.alias("ticker"),
        date.alias("date"),
        *[p.alias(name) for p, name in zip(price_values, PRICE_COLUMNS)],
        volume.alias("volume"),
    )
    return staged.select(F.inline(F.array(row)))  # filters on these columns stay above the parsing


def parse_quotes(lines: DataFrame, column: str = "value") -> DataFrame:
    """Valid quotes: ``ticker, date, open, high, low, close, adj_close, volume``."""
    return classify_quote_lines(lines, column).where(F.col("kind") == "valid").select(*QUOTE_COLUMNS)


def malformed_quote_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Quarantine: ``line, reason`` for lines that are neither headers, empty, nor valid."""
    return (
        classify_quote_lines(lines, column)
        .where(F.col("kind").isin("field_count", "bad_value"))
        .select("line", F.col("kind").alias("reason"))
    )


def filter_ticker(quotes: DataFrame, ticker: str) -> DataFrame:
    return quotes.where(F.col("ticker") == ticker)


def filter_volume(quotes: DataFrame, above: int) -> DataFrame:
    """Quotes with volume strictly above ``above``."""
    return quotes.where(F.col("volume") > above)


def quotes_per_ticker(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("quote_count"))


def volume_per_date(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("date").agg(F.sum("volume").cast("long").alias("total_volume"))


def daily_quotes(quotes: DataFrame) -> DataFrame:
    """The quote of each ticker and date. Repeats count once; dates with different quotes are left out."""
    quote = F.struct(*QUOTE_COLUMNS)
    per_day = quotes.groupBy("ticker", "date").agg(F.min(quote).alias("_low"), F.max(quote).alias("_high"))
    return per_day.where(F.col("_low") == F.col("_high")).select("_low.*")


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """``ticker, month, trading_days, open, high, low, close, volume, monthly_return`` from clean daily quotes.

    Opening and closing prices are those of the month's first and last quote. The return compares its last
    adjusted price with the ticker's last one before the month, however long ago; it is null without one or
    if that was 0. Months are merged before they are ordered.
    """
    last = F.max(F.struct("date", "close", "adj_close"))
    bars = (
        daily_quotes(quotes)
        .groupBy("ticker", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trading_days"),
            F.min(F.struct("date", "open"))["open"].alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            last["close"].alias("close"),
            F.sum("volume").alias("volume"),
            last["adj_close"].alias("_last"),
        )
    )
    before = F.lag("_last").over(Window.partitionBy("ticker").orderBy("month"))
    return bars.withColumn("monthly_return", F.when(before != 0, F.col("_last") / before - 1)).drop("_last")


def price_history(quotes: DataFrame, days: int = 20) -> DataFrame:
    """``ticker, date, adj_close, daily_return, moving_average`` (over ``days`` quotes, fewer at the start).

    Repeated quotes count once. A ticker's date with different quotes is left out, since nothing tells
    which is right. The return is null for the first quote and after a price of 0. Quotes are merged to
    one row per ticker and date before they are ordered, so a ticker's window grows with its days only.
    """
    quote = F.struct(*QUOTE_COLUMNS)
    per_day = quotes.groupBy("ticker", "date").agg(F.min(quote).alias("_low"), F.max(quote).alias("_high"))
    prices = per_day.where(F.col("_low") == F.col("_high")).select("ticker", "date", F.col("_low.adj_close").alias("adj_close"))
    by_date = Window.partitionBy("ticker").orderBy("date")
    before = F.lag("adj_close").over(by_date)
    return prices.select(
        "ticker",
        "date",
        "adj_close",
        F.when(before != 0, F.col("adj_close") / before - 1).alias("daily_return"),
        F.avg("adj_close").over(by_date.rowsBetween(1 - days, 0)).alias("moving_average"),
    )
