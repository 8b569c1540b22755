"""Reports over archived topic records (``topic_messages``) and consumer commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.operators import topics
from brook.sources.tables import read_table


def records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "topic_messages")
    return topics.records_of(df, topic) if topic else df


def decode_demo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.decode_records(records(spark, data_dir, "demo"))


def records_until_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.records_until_marker(decode_demo_records(spark, data_dir))


def drop_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.decode_records(topics.drop_redelivered(records(spark, data_dir, "demo")))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.consumer_lag(records(spark, data_dir), read_table(spark, data_dir, "consumer_positions"))


def consumer_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the records of each day waited for each consumer group, and how many still do."""
    return topics.consumer_delays(records(spark, data_dir), read_table(spark, data_dir, "consumer_positions"))


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.topic_partition_profile(records(spark, data_dir))


def memo_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.memo_words(records(spark, data_dir, "memo"))


_DEMO = """
(SELECT part_id, msg_offset, decode(key) AS key, decode(value) AS value,
        timezone('UTC', ts) AS ts
 FROM topic_messages WHERE topic = 'demo')
"""

DECODE_DEMO_RECORDS_SQL = f"SELECT * FROM {_DEMO}"

RECORDS_UNTIL_MARKER_SQL = f"""
WITH d AS (SELECT * FROM {_DEMO}),
m AS (SELECT part_id, min(msg_offset) AS marker FROM d WHERE value = 'SHUTDOWN' GROUP BY part_id)
SELECT d.* FROM d LEFT JOIN m USING (part_id) WHERE m.marker IS NULL OR d.msg_offset <= m.marker
"""

DROP_REDELIVERED_RECORDS_SQL = f"""
SELECT d.part_id, d.msg_offset, decode(d.key) AS key, decode(d.value) AS value, timezone('UTC', d.ts) AS ts
FROM topic_messages d
WHERE d.topic = 'demo' AND NOT EXISTS (
  SELECT 1 FROM topic_messages t WHERE t.topic = 'demo' AND t.part_id = d.part_id
    AND t.msg_offset < d.msg_offset AND t.key IS NOT DISTINCT FROM d.key AND t.value IS NOT DISTINCT FROM d.value)
"""

CONSUMER_LAG_SQL = """
WITH g AS (SELECT DISTINCT group_id, topic FROM consumer_positions),
e AS (SELECT topic, part_id, max(msg_offset) + 1 AS log_end_offset FROM topic_messages GROUP BY 1, 2),
c AS (SELECT group_id, topic, part_id,
             arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
      FROM consumer_positions GROUP BY 1, 2, 3)
SELECT g.group_id, g.topic, e.part_id, e.log_end_offset, c.committed_offset,
       e.log_end_offset - coalesce(c.committed_offset, 0) AS lag
FROM g JOIN e ON g.topic = e.topic
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c.part_id = e.part_id
"""

TOPIC_PARTITION_PROFILE_SQL = """
SELECT topic, part_id, count(*) AS records, count(key) AS keyed, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM topic_messages GROUP BY topic, part_id
"""

MEMO_WORDS_SQL = """
SELECT part_id, msg_offset, CAST(i - 1 AS INTEGER) AS position, w[i] AS word
FROM (SELECT part_id, msg_offset, string_split(decode(value), ' ') AS w
      FROM topic_messages WHERE topic = 'memo' AND value IS NOT NULL),
     range(1, len(w) + 1) t(i)
"""

BOOK_RECORDS_SQL = """
SELECT topic, part_id, msg_offset, key, value, timezone('UTC', ts) AS ts FROM topic_messages WHERE topic = 'book'
"""


CONSUMER_DELAY_SQL = """
WITH g AS (SELECT DISTINCT group_id, topic FROM consumer_positions),
r AS (SELECT g.group_id, m.topic, m.part_id, m.msg_offset, any_value(m.ts) AS ts, min(p.committed_at) AS read_at
      FROM g JOIN topic_messages m USING (topic)
      LEFT JOIN consumer_positions p ON p.group_id = g.group_id AND p.topic = m.topic AND p.part_id = m.part_id AND p.committed_offset > m.msg_offset
      GROUP BY ALL),
w AS (SELECT *, greatest(epoch_us(read_at) - epoch_us(ts), 0) AS wait FROM r)
SELECT group_id, topic, CAST(ts AS DATE) AS record_date, count(*) AS records, count(*) FILTER (WHERE read_at IS NULL) AS unread,
       avg(wait) FILTER (WHERE read_at IS NOT NULL) / 1e6 AS mean_wait_seconds, max(wait) FILTER (WHERE read_at IS NOT NULL) / 1e6 AS max_wait_seconds
FROM w GROUP BY ALL
"""
