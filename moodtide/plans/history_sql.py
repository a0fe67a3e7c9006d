"""DuckDB reference SQL for the history queries."""

from moodtide.plans.shared_sql import (
    ARCHIVE,
    HISTORY,
    RECORD_FIELDS,
    STATISTICS,
    TOPIC,
    TOTALS,
    bucket,
    counts,
    per_class,
    windows,
)

WINDOW_METRICS = (
    f"SELECT start, {STATISTICS}, {counts('_batch')} FROM {windows(HISTORY)}"
)

COUNT_SUMMARY = f"""
SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
    {per_class("unnest([count(*), avg({c}), stddev_samp({c}), min({c}), max({c})]) AS {c}_tweet_count_batch")}
FROM {windows(HISTORY)}"""

CLIPPED_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT unnest(['pos', 'neutral', 'neg']) AS sentiment_class, 0 AS rounds,
        unnest([{per_class("coalesce(list({c}), [])")}]) AS kept
    FROM {windows(HISTORY)}
    UNION ALL
    SELECT sentiment_class, rounds + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation + 1e-9) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes WHERE len(kept) > 1))
    WHERE len(remaining) < len(kept))
SELECT sentiment_class, max(len(kept)) OVER (PARTITION BY sentiment_class) AS windows, len(kept) AS kept_windows,
    rounds, list_avg(kept) AS mean_count, list_stddev_samp(kept) AS stddev_count
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY sentiment_class)"""

FEATURE_CORRELATIONS = f"""
WITH measures AS (SELECT unnest(['avg', 'max', 'min', 'pos', 'neutral', 'neg']) AS name, unnest(range(1, 7)) AS place),
samples AS (
    SELECT [avg_sentiment, max_sentiment, min_sentiment, pos, neutral, neg] AS x
    FROM {windows(HISTORY)} WHERE avg_sentiment IS NOT NULL)
SELECT a.name AS measure_a, b.name AS measure_b, count(x) AS windows,
    CASE WHEN least(stddev_pop(x[a.place]), stddev_pop(x[b.place])) > 1e-13
        THEN corr(x[a.place], x[b.place]) END AS correlation
FROM measures a JOIN measures b ON a.place < b.place LEFT JOIN samples ON true GROUP BY ALL"""

DISTRIBUTION_DRIFT = f"""
WITH scores AS (
    SELECT true AS is_history, sentiment FROM {HISTORY} WHERE ts IS NOT NULL
    UNION ALL SELECT false, sentiment FROM {TOPIC} WHERE ts IS NOT NULL),
bins AS (
    SELECT b::INT AS bin_no, count(*) FILTER (is_history) AS history_count,
        count(*) FILTER (NOT is_history) AS live_count
    FROM range(16) AS numbers(b)
    LEFT JOIN scores ON (b = 0 OR sentiment >= -1 + b / 8) AND (b = 15 OR sentiment < -1 + (b + 1) / 8)
    GROUP BY ALL),
shares AS (
    SELECT *, (history_count + 1) / (sum(history_count) OVER () + 16) AS history_share,
        (live_count + 1) / (sum(live_count) OVER () + 16) AS live_share
    FROM bins)
SELECT *, (live_share - history_share) * ln(live_share / history_share) AS drift FROM shares"""

FILE_QUALITY = f"""
SELECT file_name, count(*) AS total_lines, count(*) FILTER (problem = 'blank') AS blank,
    count(*) FILTER (problem = 'malformed') AS malformed, count(*) FILTER (problem = 'no_time') AS no_time,
    count(*) FILTER (problem IS NULL AND sentiment IS NULL) AS no_sentiment, count(*) FILTER (good) AS usable,
    usable - count(DISTINCT line) FILTER (good) AS repeated,
    min(ts) FILTER (good) AS first_time, max(ts) FILTER (good) AS last_time
FROM (SELECT *, problem IS NULL AND sentiment IS NOT NULL AS good FROM {HISTORY}) GROUP BY file_name"""

OUTAGES = f"""
SELECT lag(ts) OVER (ORDER BY ts) AS last_before, ts AS first_after,
    (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds
FROM (SELECT ts FROM {ARCHIVE} UNION SELECT ts FROM {HISTORY}) WHERE ts IS NOT NULL QUALIFY gap_seconds > 600"""

LOADED_LINES = f"""
SELECT file_name, line_no, coalesce(problem, 'loaded') AS outcome, {RECORD_FIELDS}
FROM {HISTORY} WHERE problem IS DISTINCT FROM 'blank'"""

WINDOW_TABLE = f"""
SELECT start, records, files, {STATISTICS}, {counts("_batch")}
FROM (
    SELECT {bucket(30)} AS start, count(DISTINCT file_name) AS files, {TOTALS}
    FROM {HISTORY} WHERE ts IS NOT NULL GROUP BY ALL)"""

SERVED_WINDOWS = f"""
SELECT start, origin, count(*) OVER (PARTITION BY start) = 2 AS replaced, {STATISTICS}, {counts()}
FROM (SELECT 'history' AS origin, * FROM {windows(HISTORY)} UNION ALL SELECT 'live', * FROM {windows(TOPIC)})
QUALIFY origin = 'history' OR NOT replaced"""
