"""The results of the feed queries, stated in DuckDB's SQL."""

from moodtide.plans.shared_sql import (
    LINK,
    SPACE,
    STATISTICS,
    bucket,
    class_of,
    counts,
    phrase_matches,
    to_utc,
    windows,
    with_score,
    with_subjects,
)

_POSTS = f"""
WITH bodies AS (
    SELECT status_id, user_id, {to_utc("created_at")} AS ts, text, retweeted, lang,
        extended_tweet.full_text IS NOT NULL AS is_extended,
        coalesce(extended_tweet.full_text, text) AS body,
        trim(regexp_replace(regexp_replace(body, '{LINK}', '', 'g'), '[{SPACE}]+', ' ', 'g'), ' ') AS clean,
        coalesce(retweeted IS NOT TRUE AND NOT contains(text, 'RT @'), false) AS original,
        coalesce(lang = 'en' AND original, false) AS wanted
    FROM statuses),
matches AS {phrase_matches("bodies", "body")},
posts AS (
    SELECT *, coalesce(body IN (SELECT matched_text FROM matches), false) AS tracked
    FROM {with_score("bodies", "clean")}),
collected AS (SELECT * FROM posts WHERE wanted AND tracked)"""

ORIGINAL_STATUSES = f"{_POSTS} SELECT status_id, ts AS created_at, body, is_extended FROM bodies WHERE wanted"

STATUS_SUBJECTS = f"""{_POSTS}
SELECT status_id, subject, count(DISTINCT phrase_id) AS phrases_matched, min(phrase_id) AS first_phrase_id
FROM bodies JOIN matches ON matched_text = body GROUP BY ALL"""

CLEAN_TEXTS = f"""{_POSTS}
SELECT status_id, clean AS clean_text, coalesce(len(regexp_extract_all(body, '{LINK}')), 0)::INT AS links_removed
FROM bodies"""

LEXICON_SCORES = f"{_POSTS} SELECT status_id, hits, sentiment, {class_of('sentiment')} AS sentiment_class FROM posts"

RULE_SCORES = f"""{_POSTS},
words AS (
    SELECT clean, unnest(list) AS written, generate_subscripts(list, 1) AS place
    FROM (SELECT DISTINCT clean, regexp_extract_all(clean, '[A-Za-z'']+') AS list FROM bodies)),
known AS (
    SELECT words.*, coalesce(valence_tenths, 0) / 10 AS v,
        (CASE kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END)::DOUBLE AS degree,
        (CASE kind WHEN 'negator' THEN -0.74 ELSE 1 END)::DOUBLE AS flip,
        min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY clean) AS but,
        NOT regexp_matches(written, '[a-z]')
            AND bool_or(regexp_matches(written, '[a-z]')) OVER (PARTITION BY clean) AS shouted
    FROM words LEFT JOIN lexicon ON token = lower(written) LEFT JOIN modifier_words ON word = lower(written)),
valences AS (
    SELECT clean,
        (v + sign(v) * (0.733 * shouted::INT
            + lag(degree, 1, 0) OVER w + 0.95 * lag(degree, 2, 0) OVER w + 0.9 * lag(degree, 3, 0) OVER w))
        * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
        * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS valence
    FROM known WINDOW w AS (PARTITION BY clean ORDER BY place)),
sums AS (
    SELECT clean, sum(valence) + sign(sum(valence)) * 0.292 * least(4, len(regexp_extract_all(clean, '!'))) AS s
    FROM valences GROUP BY clean HAVING abs(sum(valence)) >= 1e-9)
SELECT status_id, CASE WHEN body IS NOT NULL THEN coalesce(s / sqrt(s * s + 15), 0) END AS sentiment
FROM bodies LEFT JOIN sums USING (clean)"""

RULE_EFFECT = f"""{_POSTS},
with_rules AS (SELECT DISTINCT status_id, sentiment AS new_sentiment FROM ({RULE_SCORES}))
SELECT {class_of("sentiment")} AS old_class, {class_of("new_sentiment")} AS new_class, count(*) AS posts,
    avg(new_sentiment - sentiment) AS avg_shift
FROM collected JOIN with_rules USING (status_id) GROUP BY ALL"""

COLLECTED_RECORDS = (
    f'{_POSTS} SELECT ts AS "timestamp", clean AS text, sentiment FROM collected'
)

PUBLISHED_MESSAGES = f"""{_POSTS}
SELECT 'tweet' AS topic, replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS timestamp_text,
    clean AS text, sentiment
FROM collected"""

UNIQUE_STATUSES = f"{_POSTS} SELECT DISTINCT status_id, ts AS created_at, clean AS text, sentiment FROM collected"

FEED_WINDOWS = f"{_POSTS} SELECT start, {STATISTICS}, {counts('_stream')} FROM {windows('collected')}"

SUBJECT_WINDOWS = f"""{_POSTS}
SELECT subject, start, {STATISTICS}, {counts("_stream")}
FROM {windows(with_subjects("collected", "body"), "subject,")}"""

SUBJECT_BURSTS = f"""{_POSTS},
pauses AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY subject ORDER BY ts) > INTERVAL 30 SECONDS, true) AS opens
    FROM {with_subjects("collected", "body")} WHERE ts IS NOT NULL),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY subject ORDER BY ts) AS burst FROM pauses)
SELECT subject, min(ts) AS first_at, max(ts) AS last_at, count(*) AS posts, avg(sentiment) AS avg_sentiment
FROM numbered GROUP BY subject, burst HAVING count(*) >= 5"""

FUNNEL = f"""{_POSTS},
staged AS (
    SELECT *, CASE WHEN NOT tracked THEN 1 WHEN lang IS DISTINCT FROM 'en' THEN 2 WHEN retweeted THEN 3
        WHEN text IS NULL THEN 4 WHEN contains(text, 'RT @') THEN 5 ELSE 6 END AS stage
    FROM posts)
SELECT coalesce(strftime(ts, '%Y-%m-%d'), 'unknown') AS period, count(*) AS received,
    count(*) FILTER (stage = 1) AS untracked, count(*) FILTER (stage = 2) AS other_language,
    count(*) FILTER (stage = 3) AS flagged_repost, count(*) FILTER (stage = 4) AS no_text,
    count(*) FILTER (stage = 5) AS marked_repost, count(*) FILTER (stage = 6) AS kept,
    count(DISTINCT status_id) FILTER (stage = 6) AS kept_distinct
FROM staged GROUP BY ALL"""

PHRASE_YIELD = f"""{_POSTS},
hits AS (
    SELECT *, count(*) OVER (PARTITION BY status_id) AS phrases
    FROM (SELECT DISTINCT status_id, wanted, phrase_id FROM bodies JOIN matches ON matched_text = body))
SELECT phrase_id, subject, count(status_id) AS "matched", count(*) FILTER (wanted) AS kept,
    count(*) FILTER (wanted AND phrases = 1) AS kept_only
FROM track_phrases LEFT JOIN hits USING (phrase_id) GROUP BY ALL"""

REPOST_EFFECT = f"""{_POSTS}
SELECT {bucket(3600)} AS hour_start, count(*) FILTER (original) AS originals, count(*) FILTER (NOT original) AS reposts,
    avg(sentiment) FILTER (original) AS avg_original, avg(sentiment) FILTER (NOT original) AS avg_repost,
    avg(sentiment) AS avg_all
FROM posts WHERE ts IS NOT NULL AND lang = 'en' AND text IS NOT NULL AND tracked GROUP BY ALL"""

AUTHOR_BALANCE = f"""{_POSTS},
votes AS (
    SELECT {bucket(3600)} AS hour_start, user_id, count(*) AS n, avg(sentiment) AS mood
    FROM collected WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT hour_start, sum(n)::BIGINT AS posts, count(*) AS authors, sum(n * mood) / sum(n) AS avg_sentiment,
    avg(mood) AS balanced_sentiment, first(user_id ORDER BY n DESC, user_id) AS top_user_id,
    max(n) / sum(n) AS top_share
FROM votes GROUP BY ALL"""

# The query estimates ``authors``; this is the figure that it has to come close to.
EXACT_SUBJECT_REACH = f"""{_POSTS}
SELECT subject, period, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), 'all']) AS period FROM {with_subjects("bodies", "body")})
WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""
