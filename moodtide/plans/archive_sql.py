"""DuckDB SQL reference implementations of the archive queries."""

from moodtide.plans.shared_sql import (
    ARCHIVE,
    STATISTICS,
    TOTALS,
    bucket,
    class_of,
    counts,
    per_class,
    tokens,
    windows,
    with_score,
    with_subjects,
)

_WINDOWS = windows(ARCHIVE)
_TRAILING_COMPARISON_COLUMNS = per_class(
    "{c} AS {c}_tweet_count, avg({c}) OVER w AS {c}_tweet_count_mean, {c} - avg({c}) OVER w AS {c}_tweet_count_diff"
)

NEWEST_WINDOWS = f"""
SELECT start, (row_number() OVER (ORDER BY start DESC))::INT AS rank_no, {STATISTICS}, {counts("_batch")}
FROM {_WINDOWS} QUALIFY rank_no <= 50"""

ROLLUPS = f"""
WITH sized AS (
    SELECT *, {bucket(30)} AS short, count(*) OVER (PARTITION BY {bucket(30)}) AS size
    FROM {ARCHIVE} WHERE ts IS NOT NULL),
periods AS (
    SELECT grain, {bucket("seconds")} AS start, count(DISTINCT short) AS windows, max(size) AS peak_records, {TOTALS}
    FROM sized, (VALUES ('5 minutes', 300), ('1 hour', 3600), ('1 day', 86400)) AS grains(grain, seconds) GROUP BY ALL)
SELECT grain, start, records, windows, peak_records, {STATISTICS}, {counts()} FROM periods"""

TRAILING_COMPARISON = f"""
SELECT start, count(*) OVER w AS trailing_windows, {_TRAILING_COMPARISON_COLUMNS} FROM {_WINDOWS}
WINDOW w AS (ORDER BY start RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""

SMOOTHED_LEVELS = f"""
WITH RECURSIVE series AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY start) AS place FROM {_WINDOWS}),
levels AS (
    SELECT place, {per_class("{c}::DOUBLE AS {c}_level")} FROM series WHERE place = 1
    UNION ALL
    SELECT series.place, {per_class("0.1::DOUBLE * {c} + 0.9::DOUBLE * {c}_level")}
    FROM levels JOIN series ON series.place = levels.place + 1)
SELECT start, {per_class("{c} AS {c}_tweet_count, {c}_level AS {c}_tweet_count_level")}
FROM series JOIN levels USING (place)"""

FILLED_WINDOWS = f"""
WITH known AS {_WINDOWS},
grid AS (
    SELECT day + to_seconds(second) AS start
    FROM (SELECT DISTINCT start::DATE AS day FROM known), range(0, 86400, 30) AS seconds(second))
SELECT start, coalesce(records, 0) AS records, {per_class("coalesce({c}, 0) AS {c}_tweet_count")}, avg_sentiment,
    last_value(avg_sentiment IGNORE NULLS) OVER (ORDER BY start) AS last_avg_sentiment
FROM grid LEFT JOIN known USING (start)"""

NEGATIVE_SURGES = f"""
WITH surging AS (SELECT * FROM {_WINDOWS} QUALIFY neg > avg(neg) OVER () + 3 * stddev_samp(neg) OVER ())
SELECT min(start) AS episode_start, max(start) + INTERVAL 30 SECONDS AS episode_end, count(*) AS windows,
    sum(neg)::BIGINT AS neg_posts, max(neg) AS peak_count, first(start ORDER BY neg DESC, start) AS peak_start
FROM (SELECT *, epoch(start) - 30 * row_number() OVER (ORDER BY start) AS episode FROM surging) GROUP BY episode"""

THRESHOLD_SWEEP = f"""
SELECT ts::DATE AS post_day, t AS threshold_hundredths, count(*) FILTER (sentiment > t / 100) AS pos_tweet_count,
    count(*) FILTER (abs(sentiment) <= t / 100) AS neutral_tweet_count,
    count(*) FILTER (sentiment < -t / 100) AS neg_tweet_count,
    (pos_tweet_count - neg_tweet_count) / count(*) AS net_share
FROM {ARCHIVE}, (SELECT unnest([0, 5, 10, 20, 30, 50]) AS t)
WHERE ts IS NOT NULL AND sentiment IS NOT NULL GROUP BY post_day, t"""

EXTREME_POSTS = f"""
SELECT {bucket(30)} AS start,
    first(record_id ORDER BY sentiment, record_id) AS min_record_id,
    first(text ORDER BY sentiment, record_id) AS min_text, min(sentiment) AS min_sentiment,
    first(record_id ORDER BY sentiment DESC, record_id) AS max_record_id,
    first(text ORDER BY sentiment DESC, record_id) AS max_text, max(sentiment) AS max_sentiment
FROM {ARCHIVE} WHERE ts IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL"""

DAILY_SUBJECTS = f"""
WITH dated AS (SELECT *, ts::DATE AS post_day FROM {ARCHIVE} WHERE ts IS NOT NULL),
tagged AS {with_subjects("dated", "text")},
days AS (SELECT subject, post_day, {TOTALS} FROM tagged GROUP BY ALL)
SELECT subject, post_day, records AS posts, records / tracked AS voice_share, avg_sentiment, {counts()},
    records - coalesce(day_before, 0) AS posts_change
FROM days JOIN (SELECT post_day, count(DISTINCT record_id) AS tracked FROM tagged GROUP BY ALL) USING (post_day)
LEFT JOIN (SELECT subject, post_day + 1 AS post_day, records AS day_before FROM days) USING (subject, post_day)"""

STRONGEST_TOKENS = f"""
WITH weighed AS (
    SELECT post_day, token, CASE WHEN valence_tenths > 0 THEN 'pos' ELSE 'neg' END AS direction,
        count(*) AS occurrences, sum(valence_tenths)::BIGINT AS total_tenths
    FROM (SELECT ts::DATE AS post_day, unnest({tokens("text")}) AS token FROM {ARCHIVE} WHERE ts IS NOT NULL)
    JOIN lexicon USING (token) WHERE valence_tenths <> 0 GROUP BY ALL)
SELECT post_day, direction,
    (row_number() OVER (PARTITION BY post_day, direction ORDER BY abs(total_tenths) DESC, token))::INT AS rank_no,
    token, occurrences, total_tenths
FROM weighed QUALIFY rank_no <= 10"""

RISING_TOKENS = f"""
WITH used AS (
    SELECT text, {bucket(3600)} AS hour_start, count(*) OVER () AS all_posts,
        count(*) OVER (PARTITION BY {bucket(3600)}) AS hour_posts
    FROM {ARCHIVE} WHERE ts IS NOT NULL AND text IS NOT NULL),
counted AS (
    SELECT hour_start, token, all_posts, count(*) AS posts,
        hour_posts * sum(count(*)) OVER (PARTITION BY token) AS scaled
    FROM (SELECT *, unnest(list_distinct({tokens("text")})) AS token FROM used)
    GROUP BY hour_start, token, all_posts, hour_posts)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY posts * all_posts - scaled DESC, token))::INT AS rank_no,
    token, posts, scaled / all_posts AS expected_posts
FROM counted WHERE posts >= 5 AND posts * all_posts > 2 * scaled QUALIFY rank_no <= 5"""

LEXICON_GAPS = f"""
SELECT token, records AS posts, avg_sentiment, pos AS pos_posts, neg AS neg_posts, (pos - neg) / records AS lean
FROM (
    SELECT token, {TOTALS}
    FROM (SELECT sentiment, unnest(list_distinct({tokens("text")})) AS token FROM {ARCHIVE} WHERE sentiment IS NOT NULL)
    GROUP BY ALL)
WHERE records >= 20 AND token NOT IN (SELECT token FROM lexicon)"""

HASHTAG_SENTIMENT = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT record_id, sentiment, lower(unnest(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1))) AS hashtag
    FROM {ARCHIVE} WHERE sentiment IS NOT NULL),
tags AS (SELECT hashtag, count(*) AS posts, avg(sentiment) AS own_sentiment FROM uses GROUP BY ALL),
edges AS (
    SELECT a.hashtag, b.hashtag AS other, count(*) AS w
    FROM uses a JOIN uses b USING (record_id) WHERE a.hashtag <> b.hashtag GROUP BY ALL),
scores AS (
    SELECT 0 AS step, hashtag AS scored, own_sentiment AS score FROM tags
    UNION ALL
    SELECT step + 1, hashtag, (posts * own_sentiment + sum(w * score)) / (posts + sum(w))
    FROM scores JOIN edges ON other = scored JOIN tags USING (hashtag)
    WHERE step < 10 GROUP BY step, hashtag, posts, own_sentiment)
SELECT hashtag, posts, (SELECT count(*) FROM edges WHERE edges.hashtag = tags.hashtag) AS neighbours, own_sentiment,
    coalesce(score, own_sentiment) AS smoothed_sentiment
FROM tags LEFT JOIN scores ON scored = hashtag AND step = 10"""

RESCORED_POSTS = f"""
WITH posts AS (SELECT record_id, text, sentiment AS earlier FROM {ARCHIVE})
SELECT record_id, sentiment, {class_of("earlier")} AS old_class, {class_of("sentiment")} AS new_class
FROM {with_score("posts", "text")}"""

DUPLICATE_TEXT_EFFECT = f"""
SELECT ts::DATE AS post_day, count(*) AS posts, count(DISTINCT text) AS texts, max(copies) AS top_text_posts,
    avg(sentiment) AS avg_sentiment, sum(sentiment / copies) / texts AS per_text_sentiment
FROM (
    SELECT *, count(*) OVER (PARTITION BY ts::DATE, text) AS copies
    FROM {ARCHIVE} WHERE ts IS NOT NULL AND text IS NOT NULL AND sentiment IS NOT NULL)
GROUP BY post_day"""
