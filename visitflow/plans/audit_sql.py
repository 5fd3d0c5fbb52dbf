"""Reference SQL (DuckDB dialect) for the broker, offset and index audits.

Each statement computes, straight from the tables registered as views under
their names, what the job of the same name returns. Tests run both and
compare. Jobs that read XML have no SQL here: the SQL would need its own XML
reading rules and would no longer be an independent statement of the result.
"""

PARTITION_SKEW_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", value FROM broker_messages),
p AS (
  SELECT topic, "partition", count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes
  FROM d GROUP BY topic, "partition")
SELECT topic, "partition", messages, CAST(bytes AS BIGINT) AS bytes,
       messages / sum(messages) OVER (PARTITION BY topic) AS share,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY messages DESC, "partition") AS INTEGER) AS rank
FROM p
"""

MESSAGE_SIZE_STATS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM broker_messages)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(value) AS messages,
       CAST(min(octet_length(value)) AS INTEGER) AS minBytes,
       CAST(max(octet_length(value)) AS INTEGER) AS maxBytes,
       avg(octet_length(value)) AS avgBytes,
       count(*) FILTER (WHERE value IS NULL) AS nulls
FROM d GROUP BY 1, 2 HAVING count(value) > 0
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM broker_messages),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gapStart, nxt AS gapEnd FROM n WHERE nxt > "offset" + 1
"""

CONSUMER_LAG_SQL = """
WITH ends AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS endOffset
  FROM broker_messages GROUP BY topic, "partition"),
group_topics AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, committed_at) AS committed
  FROM consumer_offsets GROUP BY group_id, topic, "partition")
SELECT g.group_id, e.topic, e."partition", e.endOffset, l.committed,
       CASE WHEN l.committed IS NULL OR l.committed < e.first_offset THEN e.endOffset - e.first_offset
            ELSE greatest(e.endOffset - l.committed, 0) END AS lag,
       CASE WHEN l.committed IS NULL THEN 'none'
            WHEN l.committed > e.endOffset THEN 'ahead'
            WHEN l.committed < e.first_offset THEN 'expired'
            ELSE 'ok' END AS status
FROM group_topics g
JOIN ends e ON g.topic = e.topic
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = e.topic AND l."partition" = e."partition"
"""

EXACT_DUPLICATE_MESSAGES_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value, count(*) AS copies,
       count(DISTINCT ("partition", "offset")) AS offsets
FROM broker_messages WHERE value IS NOT NULL
GROUP BY topic, key, value HAVING count(*) > 1
"""

FORMAT_TIME_SQL = """
SELECT DISTINCT "timestamp", strftime(timezone('UTC', "timestamp"), '%Y/%m/%d %H:%M:%S') AS text
FROM broker_messages
"""

INDEX_DUPLICATE_DOCS_SQL = """
WITH r AS (
  SELECT doc_id, visitId, first_value(doc_id) OVER w AS keeper, row_number() OVER w AS rn
  FROM visit_index WHERE visitId <> ''
  WINDOW w AS (PARTITION BY visitId ORDER BY indexed_at DESC, doc_id ASC))
SELECT doc_id, visitId, keeper FROM r WHERE rn > 1
"""

OFFSET_REPORT_SQL = """
SELECT topic, "partition", min("offset") AS fromOffset, max("offset") + 1 AS untilOffset,
       count(DISTINCT "offset") AS messages
FROM broker_messages GROUP BY topic, "partition"
"""

STREAM_TWO_GROUPS_SQL = """
WITH r AS (
  SELECT "partition", count(DISTINCT "offset") AS messages, min("offset") AS firstOffset, max("offset") AS lastOffset
  FROM broker_messages WHERE topic = 'visit-log' GROUP BY "partition")
SELECT 'visit-indexer' AS group_id, * FROM r
UNION ALL
SELECT 'visit-auditor' AS group_id, * FROM r
"""

GROUP_CONSUME_SQL = """
WITH bounds AS (
  SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset
  FROM broker_messages WHERE topic IN ('visit-log', 'visit-log-backfill') GROUP BY topic, "partition"),
commits AS (
  SELECT topic, "partition", arg_max(committed_offset, committed_at) AS committed
  FROM consumer_offsets WHERE group_id = 'visit-indexer' GROUP BY topic, "partition"),
starts AS (
  SELECT b.topic, b."partition",
         CASE WHEN c.committed BETWEEN b.first_offset AND b.last_offset + 1 THEN c.committed
              ELSE b.first_offset END AS start_offset
  FROM bounds b LEFT JOIN commits c USING (topic, "partition"))
SELECT DISTINCT m.topic, m."partition", m."offset", decode(m.key) AS key, decode(m.value) AS value
FROM broker_messages m JOIN starts s USING (topic, "partition")
WHERE m."offset" >= s.start_offset
"""

ENVELOPE_INGEST_SQL = """
SELECT json_extract_string(decode(value), '$.payload') AS input
FROM broker_messages
WHERE topic = 'connect-lines' AND value IS NOT NULL
  AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
"""

ENVELOPE_QUARANTINE_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value
FROM broker_messages
WHERE topic = 'connect-lines'
  AND (value IS NULL OR NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT')
"""
