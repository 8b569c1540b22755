"""Book feeds and the book topic: normalised feed rows, Book messages, prices and the catalogue.

Inputs are the stored search responses (``feed_responses``), the archived ``book`` topic
(``topic_messages``) and the catalogue (``books``, ``authors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.operators import feeds, joins, topics
from brook.session import new_run_dir
from brook.sources.tables import read_table
from brook.sources.topics import first_offset, read_topic, write_topic

BOOK_TOPIC = "book"
TOPIC_PARTITIONS = 3
BOOK_ORDER = ["response_id", "item_index", "source"]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def flatten_feed(spark: SparkSession, feed_responses: DataFrame, feed: str, out_dir: str, more: tuple[str, ...] = ()) -> DataFrame:
    """Book rows of one feed, with bodies that are not valid JSON set aside.

    Each body is parsed once; book rows and rejected bodies are written together to ``out_dir``
    split by ``outcome`` (``book`` / ``rejected``). Returns the book rows as read back; ``more`` may name
    their ``description``.
    """
    outcomes = feeds.feed_outcomes(feed_responses, feed)
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return spark.read.schema(outcomes.schema).parquet(out_dir).where(F.col("outcome") == "book").select(*feeds.BOOK_ROW_COLUMNS, *more)


def rejected_bodies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The responses ``flatten_feed`` set aside: ``response_id, body``."""
    schema = "response_id long, body string, outcome string"
    return spark.read.schema(schema).parquet(out_dir).where(F.col("outcome") == "rejected").select("response_id", "body")


def documents_feed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_feed(spark, responses(spark, data_dir), "documents", new_run_dir(spark, "documents_feed_books"))


def items_feed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_feed(spark, responses(spark, data_dir), "items", new_run_dir(spark, "items_feed_books"))


def book_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.encode_messages(feeds.normalized_books(responses(spark, data_dir)))


def publish_feeds(spark: SparkSession, feed_responses: DataFrame, target: str, work_dir: str) -> DataFrame:
    """Normalise both feeds, encode every book and publish keyless records to the book topic.

    Each body is parsed once: book rows and bodies that are not valid JSON are written per feed
    under ``work_dir`` (see ``flatten_feed``), and the book rows are encoded from there. Returns
    the published records (``topic, key, value``), whose time is that of their response; for an archive target they are read back.
    """
    books = flatten_feed(spark, feed_responses, "documents", f"{work_dir}/documents").unionByName(
        flatten_feed(spark, feed_responses, "items", f"{work_dir}/items")
    )
    encoded = feeds.encode_messages(books).join(feed_responses.select("response_id", "fetched_at"), "response_id")
    records = encoded.select(*BOOK_ORDER, "fetched_at", F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value"))
    firsts = write_topic(records, target, BOOK_TOPIC, TOPIC_PARTITIONS, BOOK_ORDER, keyless=True, time="fetched_at")
    published = F.col("msg_offset") >= first_offset(firsts)
    return read_topic(spark, target, BOOK_TOPIC).where(published).select("topic", "key", "value")


def book_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "book_feed_publish")
    return publish_feeds(spark, responses(spark, data_dir), f"{run}/topic", f"{run}/feeds")


def book_master_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue entry per ISBN-13 from both feeds; bodies that are not valid JSON are set aside."""
    run, found = new_run_dir(spark, "book_master_catalogue"), responses(spark, data_dir)
    books = flatten_feed(spark, found, "documents", f"{run}/documents").unionByName(flatten_feed(spark, found, "items", f"{run}/items"))
    return feeds.master_catalogue(books.join(found.select("response_id", "fetched_at"), "response_id"))


#: Folders of the search index; a word lies in one of them.
INDEX_SHARDS = 64


def _shard(word: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_SHARDS)).cast("int")


def store_search_index(index: DataFrame, path: str) -> None:
    """Write the index so that a word is found by opening one folder, in files sorted by word."""
    sharded = index.withColumn("shard", _shard(F.col("word")))
    sharded.repartition("shard").sortWithinPartitions("shard", "word").write.partitionBy("shard").parquet(path)


def read_search_index(spark: SparkSession, path: str, word: str | None = None) -> DataFrame:
    """The stored index, or the entries of one ``word`` in any case."""
    schema = "word string, isbn13 string, title_hits long, description_hits long, books_with_word long, shard int"
    index = spark.read.schema(schema).parquet(path)
    if word is not None:
        shard = spark.range(1).select(_shard(F.lit(word.lower()))).first()[0]
        index = index.where((F.col("shard") == shard) & (F.col("word") == word.lower()))
    return index.drop("shard")


def book_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words the newest listing of each book holds; bodies that are not valid JSON are set aside."""
    run, found = new_run_dir(spark, "book_search_index"), responses(spark, data_dir)
    books = [flatten_feed(spark, found, feed, f"{run}/{feed}", more=("description",)) for feed in feeds.FEEDS]
    store_search_index(feeds.search_index(books[0].unionByName(books[1]).join(found.select("response_id", "fetched_at"), "response_id")), f"{run}/index")
    return read_search_index(spark, f"{run}/index")


def catch_up_price_stats(spark: SparkSession, records: DataFrame, positions: DataFrame, group: str, run_dir: str) -> DataFrame:
    """Price statistics per source of the book records that ``group`` hasn't read yet.

    Reading starts at the group's latest commit in each partition. Payloads that don't decode are set
    aside. The report is stored first and then the new positions, in ``run_dir``/positions, so a run that
    fails in between is repeated and nothing is skipped.
    """
    latest = F.max(F.struct("committed_at", "committed_offset"))["committed_offset"]
    mine = positions.where((F.col("group_id") == group) & (F.col("topic") == BOOK_TOPIC))
    starts = mine.groupBy("part_id").agg(latest.alias("_start"))
    unread = records.join(starts, "part_id", "left").where(F.col("_start").isNull() | (F.col("msg_offset") >= F.col("_start")))
    price = F.col("price")
    stats = (
        decode_with_quarantine(spark, unread.select(records.columns), f"{run_dir}/records")
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max(price).alias("max_price"),
            F.min(price).alias("min_price"),
            F.avg(price.cast("double")).alias("mean_price"),
        )
    )
    stats.write.parquet(f"{run_dir}/stats")
    read = spark.read.schema("part_id int, msg_offset long").parquet(f"{run_dir}/records")
    read.groupBy("part_id").agg((F.max("msg_offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), F.lit(BOOK_TOPIC).alias("topic"), "part_id", "committed_offset", F.current_timestamp().alias("committed_at")
    ).write.parquet(f"{run_dir}/positions")
    return spark.read.schema(stats.schema).parquet(f"{run_dir}/stats")


def price_stats_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the price statistics group hasn't read of the book topic, summed up per source."""
    positions = read_table(spark, data_dir, "consumer_positions")
    return catch_up_price_stats(spark, book_records(spark, data_dir), positions, "price-stats", new_run_dir(spark, "price_stats_catch_up"))


def book_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages").where(F.col("topic") == BOOK_TOPIC)


def decoded_books(records: DataFrame) -> DataFrame:
    """Valid Book messages of ``records`` with partition, offset and time; others are dropped."""
    return topics.decode_book_records(records).where("valid").drop("valid", "key", "value", "topic")


def undecodable_books(records: DataFrame) -> DataFrame:
    """The set-aside records whose value is not a valid Book encoding."""
    return topics.decode_book_records(records).where(~F.col("valid")).select(*records.columns)


def decode_with_quarantine(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Decodes every record once and writes the result to ``out_dir`` split by ``outcome``:
    decoded fields for valid records (``outcome=decoded``), the original payload for the set-aside
    ones (``outcome=undecodable``). Returns the decoded part as read back."""
    decoded = (
        topics.decode_book_records(records)
        .withColumn("outcome", F.when(F.col("valid"), F.lit("decoded")).otherwise(F.lit("undecodable")))
        .withColumn("value", F.when(~F.col("valid"), F.col("value")))
        .drop("key", "topic", "valid")
    )
    decoded.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return spark.read.schema(decoded.schema).parquet(out_dir).where(F.col("outcome") == "decoded").drop("outcome", "value")


def book_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "book_message_decode")
    return decode_with_quarantine(spark, book_records(spark, data_dir), out_dir).select(
        "part_id", "msg_offset", "title", "author", "publisher", "isbn", "price", "publication_date", "source"
    )


def price_stats(books: DataFrame, clock: F.Column, size: str = "1 minute") -> DataFrame:
    """``source, window_start, window_end, max_price, min_price, mean_price`` per window of ``clock``."""
    return (
        books.groupBy("source", F.window(clock, size).alias("w"))
        .agg(
            F.max("price").alias("max_price"),
            F.min("price").alias("min_price"),
            F.avg(F.col("price").cast("double")).alias("mean_price"),
        )
        .select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "max_price", "min_price", "mean_price")
    )


def book_price_stats_by_record_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_stats(decoded_books(book_records(spark, data_dir)), F.col("ts"))


def isbn_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.isbn_price_comparison(feeds.normalized_books(responses(spark, data_dir)))


def spread_keyless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    books = feeds.normalized_books(responses(spark, data_dir)).select("response_id", "item_index")
    return topics.spread_records(books, ["response_id", "item_index"], TOPIC_PARTITIONS).select(
        "response_id", "item_index", "part_no"
    )


def authors_books(authors: DataFrame, books: DataFrame, how: str = "inner") -> DataFrame:
    """Authors joined to the book they wrote (``book_id = books.id``), clashing names prefixed."""
    return joins.join_on_columns(authors, books, "book_id", "id", how).select(
        authors["id"].alias("author_id"),
        authors["name"].alias("author_name"),
        authors["book_id"].alias("book_id"),
        books["name"].alias("book_name"),
        books["year"].alias("year"),
    )


def authors_and_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author with their book, and every book without one. Many authors share a book or have none."""
    authors, books = read_table(spark, data_dir, "authors"), read_table(spark, data_dir, "books")
    joined = joins.join_full_salted(authors, books, "book_id", "id", hot_rows=100_000)
    return joined.select(
        authors["id"].alias("author_id"), authors["name"].alias("author_name"), books["id"].alias("book_id"), books["name"].alias("book_name"), books["year"].alias("year")
    )


AUTHORS_AND_BOOKS_SQL = """
SELECT a.id AS author_id, a.name AS author_name, b.id AS book_id, b.name AS book_name, b.year
FROM authors a FULL JOIN books b ON a.book_id = b.id
"""


def authors_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors_books(read_table(spark, data_dir, "authors"), read_table(spark, data_dir, "books"))


AUTHORS_WITH_BOOKS_SQL = """
SELECT a.id AS author_id, a.name AS author_name, a.book_id, b.name AS book_name, b.year
FROM authors a JOIN books b ON a.book_id = b.id
"""

AUTHORS_ENRICHED_SQL = """
SELECT a.id AS author_id, a.name AS author_name, a.book_id, b.name AS book_name, b.year
FROM authors a LEFT JOIN books b ON a.book_id = b.id
"""

_DOCS = """
(SELECT response_id, try(json_extract(body, '$.documents')) AS arr FROM feed_responses
 WHERE feed = 'documents' AND json_valid(body))
"""

DOCUMENTS_FEED_BOOKS_SQL = f"""
SELECT response_id, CAST(i - 1 AS INTEGER) AS item_index,
       arr[i] ->> 'title' AS title,
       CASE WHEN json_type(arr[i] -> 'authors') = 'ARRAY'
            THEN array_to_string(CAST(arr[i] -> 'authors' AS VARCHAR[]), ',') END AS author,
       arr[i] ->> 'publisher' AS publisher, arr[i] ->> 'isbn' AS isbn,
       CAST(arr[i] ->> 'price' AS INTEGER) AS price, arr[i] ->> 'datetime' AS publication_date,
       'feed_a' AS source
FROM (SELECT response_id, CAST(arr AS JSON[]) AS arr FROM {_DOCS} WHERE json_type(arr) = 'ARRAY'),
     range(1, len(arr) + 1) t(i)
"""

ITEMS_FEED_BOOKS_SQL = """
SELECT response_id, CAST(i - 1 AS INTEGER) AS item_index,
       arr[i] ->> 'title' AS title, arr[i] ->> 'author' AS author, arr[i] ->> 'publisher' AS publisher,
       arr[i] ->> 'isbn' AS isbn,
       CASE WHEN regexp_full_match(arr[i] ->> 'discount', '[0-9]+') THEN TRY_CAST(arr[i] ->> 'discount' AS INTEGER) END AS price,
       arr[i] ->> 'pubdate' AS publication_date, 'feed_b' AS source
FROM (SELECT response_id, CAST(json_extract(body, '$.items') AS JSON[]) AS arr FROM feed_responses
      WHERE feed = 'items' AND json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY'),
     range(1, len(arr) + 1) t(i)
"""

ISBN_PRICE_COMPARISON_SQL = f"""
WITH b AS (SELECT * FROM ({DOCUMENTS_FEED_BOOKS_SQL}) UNION ALL SELECT * FROM ({ITEMS_FEED_BOOKS_SQL})),
u AS (SELECT split_part(trim(isbn), ' ', -1) AS isbn13, price, source FROM b)
SELECT isbn13, min(price) FILTER (WHERE source = 'feed_a') AS documents_min_price,
       min(price) FILTER (WHERE source = 'feed_b') AS items_min_price,
       items_min_price - documents_min_price AS price_gap
FROM u WHERE isbn13 <> '' AND price > 0 GROUP BY isbn13
"""

SPREAD_KEYLESS_RECORDS_SQL = f"""
WITH b AS (SELECT response_id, item_index FROM ({DOCUMENTS_FEED_BOOKS_SQL})
           UNION ALL SELECT response_id, item_index FROM ({ITEMS_FEED_BOOKS_SQL}))
SELECT response_id, item_index,
       CAST((row_number() OVER (ORDER BY response_id, item_index) - 1) % 3 AS INTEGER) AS part_no
FROM b
"""

BOOK_MASTER_CATALOGUE_SQL = f"""
WITH b AS (SELECT * FROM ({DOCUMENTS_FEED_BOOKS_SQL}) UNION ALL SELECT * FROM ({ITEMS_FEED_BOOKS_SQL})),
u AS (SELECT b.*, split_part(trim(isbn), ' ', -1) AS isbn13, fetched_at, (fetched_at, response_id, item_index) AS o
      FROM b JOIN feed_responses USING (response_id)),
n AS (SELECT isbn13, title, author, publisher FROM u QUALIFY row_number() OVER (PARTITION BY isbn13 ORDER BY o DESC) = 1),
g AS (SELECT isbn13, arg_max(price, o) FILTER (WHERE source = 'feed_a' AND price > 0) AS documents_price,
             arg_max(price, o) FILTER (WHERE source = 'feed_b' AND price > 0) AS items_price,
             count(*) AS listings, max(fetched_at) AS last_seen FROM u WHERE isbn13 <> '' GROUP BY isbn13)
SELECT isbn13, replace(replace(title, '<b>', ''), '</b>', '') AS title, replace(author, '^', ',') AS author, publisher,
       documents_price, items_price, listings, last_seen
FROM g JOIN n USING (isbn13)
"""

# Prices of published books: a message has no null price, it reads as 0.
BOOK_PRICE_MONITOR_SQL = f"""
WITH b AS (SELECT * FROM ({DOCUMENTS_FEED_BOOKS_SQL}) UNION ALL SELECT * FROM ({ITEMS_FEED_BOOKS_SQL})),
u AS (SELECT source, coalesce(price, 0) AS price, date_trunc('minute', fetched_at) AS m FROM b JOIN feed_responses USING (response_id))
SELECT source, m AS window_start, m + INTERVAL 1 MINUTE AS window_end, max(price) AS max_price, min(price) AS min_price, avg(price) AS mean_price
FROM u GROUP BY source, m
"""

BOOK_SEARCH_INDEX_SQL = f"""
WITH d AS (SELECT response_id, CAST(i - 1 AS INTEGER) AS item_index, arr[i] ->> 'title' AS title, arr[i] ->> 'contents' AS description, arr[i] ->> 'isbn' AS isbn
           FROM (SELECT response_id, CAST(arr AS JSON[]) AS arr FROM {_DOCS} WHERE json_type(arr) = 'ARRAY'), range(1, len(arr) + 1) t(i)),
i AS (SELECT response_id, CAST(i - 1 AS INTEGER) AS item_index, arr[i] ->> 'title' AS title, arr[i] ->> 'description' AS description, arr[i] ->> 'isbn' AS isbn
      FROM (SELECT response_id, CAST(json_extract(body, '$.items') AS JSON[]) AS arr FROM feed_responses
            WHERE feed = 'items' AND json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY'), range(1, len(arr) + 1) t(i)),
u AS (SELECT b.*, split_part(trim(isbn), ' ', -1) AS isbn13, fetched_at FROM (FROM d UNION ALL FROM i) b JOIN feed_responses USING (response_id)),
n AS (SELECT isbn13, replace(replace(coalesce(title, ''), '<b>', ''), '</b>', '') AS t, replace(replace(coalesce(description, ''), '<b>', ''), '</b>', '') AS c
      FROM u WHERE isbn13 <> '' QUALIFY row_number() OVER (PARTITION BY isbn13 ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1),
w AS (SELECT isbn13, 1 AS a, 0 AS b, unnest(regexp_extract_all(t, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS x FROM n
      UNION ALL SELECT isbn13, 0, 1, unnest(regexp_extract_all(c, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) FROM n),
g AS (SELECT lower(x) AS word, isbn13, CAST(sum(a) AS BIGINT) AS title_hits, CAST(sum(b) AS BIGINT) AS description_hits FROM w GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY word) AS books_with_word FROM g
"""
