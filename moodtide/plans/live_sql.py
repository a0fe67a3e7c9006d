"""The results of the live queries, stated in DuckDB's SQL."""

from moodtide.plans.shared_sql import (
    HISTORY,
    RECORD_FIELDS,
    STATISTICS,
    TOPIC,
    TOTALS,
    bucket,
    unpivot_classes,
    counts,
    per_class,
    windows,
    with_subjects,
)

_METRICS = f"{STATISTICS}, {counts('_stream')}"
_MEANS = "count(*) AS seen, " + per_class("avg({c}) AS mean_{c}")
_MEAN_COMPARISON_COLUMNS = per_class(
    "mean_{c} AS {c}_tweet_count_batch, {c} AS {c}_tweet_count_stream, {c} - mean_{c} AS {c}_tweet_count_diff"
)
# How many seconds the greatest earlier record time lies past the end of a record's window.
_OVERDUE = f"""(
    SELECT *, epoch(max(ts) OVER (ORDER BY appended_at, partition_id, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {bucket(30)}) - 30 AS overdue
    FROM {TOPIC} WHERE ts IS NOT NULL)"""

WINDOW_METRICS = f"SELECT start, {_METRICS} FROM {windows(TOPIC)}"

BASELINE_COMPARISON = f"""
SELECT start, {STATISTICS}, {_MEAN_COMPARISON_COLUMNS} FROM {windows(TOPIC)}, (SELECT {_MEANS} FROM {windows(HISTORY)})"""

WINDOWS_AFTER_BACKLOG = f"""
WITH fresh AS (
    SELECT * FROM {TOPIC}
    QUALIFY coalesce(
        msg_offset > max(msg_offset) FILTER (appended_at < '2024-03-09 00:00:15') OVER (PARTITION BY partition_id),
        true))
SELECT start, {_METRICS} FROM {windows("fresh")}"""

WINDOWS_BY_RUN = f"""
WITH messages AS {TOPIC},
runs AS (
    SELECT 1 AS run_no, * FROM messages WHERE appended_at < '2024-03-10 00:00:15' UNION ALL SELECT 2, * FROM messages)
SELECT run_no, start, {_METRICS} FROM {windows("runs", "run_no,")}"""

UPSERTED_WINDOWS = f"""
SELECT start, records, last_appended_at, {_METRICS}
FROM (
    SELECT {bucket(30)} AS start, max(appended_at) AS last_appended_at, {TOTALS}
    FROM {TOPIC} WHERE ts IS NOT NULL GROUP BY ALL)"""

BOARD_SNAPSHOTS = f"""
WITH messages AS {TOPIC},
known AS (
    SELECT * FROM (SELECT DISTINCT appended_at::DATE AS arrival_day FROM messages)
    JOIN messages ON appended_at::DATE <= arrival_day)
SELECT arrival_day, start, (row_number() OVER (PARTITION BY arrival_day ORDER BY start DESC))::INT AS rank_no,
    count(*) OVER (PARTITION BY arrival_day) AS windows_seen, {_METRICS}
FROM {windows("known", "arrival_day,")} QUALIFY rank_no <= 20"""

SLIDING_WINDOWS = f"""
WITH moved AS (SELECT ts - to_seconds(lead) AS ts, sentiment FROM {TOPIC}, range(0, 300, 30) AS leads(lead))
SELECT start, {_METRICS} FROM {windows("moved")}"""

SENTIMENT_REVERSALS = f"""
SELECT start, lag(start) OVER (ORDER BY start) AS previous_start,
    CASE WHEN pos > neg THEN 'pos' ELSE 'neg' END AS mood, pos - neg AS margin
FROM {windows(TOPIC)} WHERE abs(pos - neg) >= 3 QUALIFY mood <> lag(mood) OVER (ORDER BY start)"""

COUNT_ALERTS = f"""
WITH usual AS (
    SELECT sentiment_class, avg(posts) AS history_mean, stddev_samp(posts) AS history_stddev
    FROM {unpivot_classes(windows(HISTORY))} GROUP BY ALL)
SELECT start, sentiment_class, posts AS live_count, history_mean, history_stddev,
    (posts - history_mean) / history_stddev AS z_score
FROM {unpivot_classes(windows(TOPIC))} JOIN usual USING (sentiment_class) WHERE history_stddev > 0 AND z_score > 3"""

SAME_HOUR_COMPARISON = f"""
SELECT start, coalesce(seen, 0) AS history_windows, {_MEAN_COMPARISON_COLUMNS}
FROM {windows(TOPIC)}
LEFT JOIN (SELECT hour(start) AS hour_no, {_MEANS} FROM {windows(HISTORY)} GROUP BY ALL) ON hour_no = hour(start)"""

SUBJECT_COMPARISON = f"""
WITH past AS {HISTORY}, messages AS {TOPIC},
usual AS (SELECT subject, {_MEANS} FROM {windows(with_subjects("past", "text"), "subject,")} GROUP BY ALL)
SELECT subject, start, coalesce(seen, 0) AS history_windows, {_MEAN_COMPARISON_COLUMNS}
FROM {windows(with_subjects("messages", "text"), "subject,")} LEFT JOIN usual USING (subject)"""

ARCHIVED_MESSAGES = f"""
SELECT partition_id, msg_offset, coalesce(problem, 'stored') AS outcome, {RECORD_FIELDS} FROM {TOPIC}"""

TOPIC_HEALTH = f"""
SELECT {bucket(3600, "appended_at")} AS start, count(*) AS messages, count(*) FILTER (problem = 'blank') AS blank,
    count(*) FILTER (problem = 'malformed') AS malformed, count(*) FILTER (problem = 'no_time') AS no_time,
    count(ts) FILTER (sentiment IS NULL) AS no_sentiment, count(ts) FILTER (sentiment IS NOT NULL) AS usable,
    count(*) FILTER (appended_at > ts + INTERVAL 10 SECONDS) AS overdue,
    max(epoch_us(appended_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM {TOPIC} GROUP BY ALL"""

LATENESS_SWEEP = f"""
SELECT lateness_seconds, count(ts) AS records, count(*) FILTER (overdue >= lateness_seconds) AS late_records,
    count(DISTINCT {bucket(30)}) FILTER (overdue >= lateness_seconds) AS windows_affected,
    late_records / nullif(records, 0) AS late_share
FROM (SELECT unnest([0, 10, 30, 60, 300, 3600]) AS lateness_seconds) LEFT JOIN {_OVERDUE} ON true
GROUP BY lateness_seconds"""

PARTITION_AUDIT = f"""
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets, count(*) - count(ts) AS unusable,
    count(ts) FILTER (copy_no > 1) AS resent, max(epoch_us(appended_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY appended_at, partition_id, msg_offset) AS copy_no
    FROM {TOPIC})
GROUP BY partition_id"""

# A closed window may or may not count its late records: its counts lie between the two rows given here.
CLOSED_WINDOW_BOUNDS = f"""
WITH arrivals AS {_OVERDUE},
counted AS (
    SELECT 'most' AS bound, * FROM arrivals UNION ALL SELECT 'least', * FROM arrivals WHERE coalesce(overdue, 0) < 10)
SELECT bound, start, {_METRICS} FROM {windows("counted", "bound,")}
WHERE start + INTERVAL 40 SECONDS <= (SELECT max(ts) FROM arrivals)"""

# The query reports the frequent ones of these rows, and may count them slightly too low.
EXACT_HASHTAG_USES = f"""
SELECT post_day, hashtag, count(*) AS uses, (sum(count(*)) OVER (PARTITION BY post_day))::BIGINT AS day_uses
FROM (
    SELECT DISTINCT partition_id, msg_offset, ts::DATE AS post_day,
        lower(unnest(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1))) AS hashtag
    FROM {TOPIC} WHERE ts IS NOT NULL)
GROUP BY post_day, hashtag"""
