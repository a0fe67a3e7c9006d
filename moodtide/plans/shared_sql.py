"""Building blocks of the DuckDB statements that the tests compare the queries with.

The statements are written for plainness, not for scale, and expect the dataset's tables under their names.
Times come out as UTC timestamps without a zone.
"""

SPACE = r" \t\n\v\f\r"
LINK = f"https?://[^{SPACE}]+"
CLASSES = ("pos", "neutral", "neg")
STATISTICS = "min_sentiment, avg_sentiment, max_sentiment"

TOTALS = """count(*) AS records,
    min(sentiment) AS min_sentiment, avg(sentiment) AS avg_sentiment, max(sentiment) AS max_sentiment,
    count(*) FILTER (sentiment > 0.1::DOUBLE) AS pos,
    count(*) FILTER (abs(sentiment) <= 0.1::DOUBLE) AS neutral,
    count(*) FILTER (sentiment < -0.1::DOUBLE) AS neg"""


def to_utc(time: str) -> str:
    """An instant as a UTC timestamp, whatever the connection's zone."""
    return f"make_timestamp(epoch_us({time}))"


def bucket(seconds: int | str, time: str = "ts") -> str:
    """The start of the epoch-aligned period that holds a time."""
    return f"time_bucket(to_seconds({seconds}), {time}, TIMESTAMP '1970-01-01')"


def unicode_lower(text: str) -> str:
    """Full Unicode lower case. DuckDB maps letter by letter, which differs for the dotted capital I."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def tokens(text: str) -> str:
    """The list of a text's tokens."""
    return f"regexp_extract_all({unicode_lower(text)}, '[a-z]+')"


def class_of(score: str) -> str:
    """The class of a score."""
    return f"""CASE WHEN {score} > 0.1::DOUBLE THEN 'pos' WHEN {score} < -0.1::DOUBLE THEN 'neg'
        WHEN {score} IS NOT NULL THEN 'neutral' END"""


def per_class(template: str) -> str:
    """A list of expressions with ``{c}`` replaced by each class in turn."""
    return ", ".join(template.format(c=name) for name in CLASSES)


def counts(suffix: str = "") -> str:
    """The class counts under their output names."""
    return per_class("{c} AS {c}_tweet_count" + suffix)


def windows(records: str, keys: str = "") -> str:
    """The 30-second windows of a relation with ``ts`` and ``sentiment``; ``keys`` end with a comma."""
    return f"(SELECT {keys} {bucket(30)} AS start, {TOTALS} FROM {records} WHERE ts IS NOT NULL GROUP BY ALL)"


def unpivot_classes(relation: str) -> str:
    """Windows with one row for each ``sentiment_class`` and its count ``posts``."""
    return f"(UNPIVOT {relation} ON pos, neutral, neg INTO NAME sentiment_class VALUE posts)"


def phrase_matches(rows: str, text: str) -> str:
    """Each distinct text with the ``phrase_id`` and ``subject`` of every phrase that matches it."""
    return f"""(
    SELECT matched_text, phrase_id, subject
    FROM (SELECT DISTINCT {text} AS matched_text, {unicode_lower(text)} AS haystack FROM {rows}),
        (SELECT phrase_id, subject, unnest(string_split({unicode_lower("phrase")}, ' ')) AS term FROM track_phrases)
    WHERE term <> '' GROUP BY ALL HAVING bool_and(contains(haystack, term)))"""


def with_subjects(rows: str, text: str) -> str:
    """Each row once for every subject that matches it."""
    return f"""(
    SELECT r.*, subject FROM {rows} r
    JOIN (SELECT DISTINCT matched_text, subject FROM {phrase_matches(rows, text)}) ON matched_text = r.{text})"""


def with_score(rows: str, text: str) -> str:
    """Each row with the ``hits`` and the ``sentiment`` of a text under the lexicon."""
    return f"""(
    SELECT r.*, coalesce(found, 0) AS hits,
        CASE WHEN r.{text} IS NOT NULL THEN coalesce(total / sqrt(total * total + 15), 0) END AS sentiment
    FROM {rows} r LEFT JOIN (
        SELECT scored_text, count(*) AS found, sum(valence_tenths) / 10 AS total
        FROM (SELECT scored_text, unnest({tokens("scored_text")}) AS token
            FROM (SELECT DISTINCT {text} AS scored_text FROM {rows}))
        JOIN lexicon USING (token) GROUP BY ALL
    ) ON scored_text = r.{text})"""


def _decode_lines(rows: str) -> str:
    return rf"""(
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc,
            regexp_extract(doc ->> '$.timestamp',
                '^(\d{{4}}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?)(?:([+-])(\d\d):([0-5]\d))?$',
                ['clock', 'sign', 'hours', 'minutes']) AS parts
        FROM {rows})
    SELECT * EXCLUDE (parts),
        try_cast(parts.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(parts.sign || parts.hours AS INT) * 60 + try_cast(parts.sign || parts.minutes AS INT), 0)) AS ts,
        CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text,
        CASE WHEN json_type(doc, '$.sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND isfinite(try_cast(doc ->> '$.sentiment' AS DOUBLE))
            THEN try_cast(doc ->> '$.sentiment' AS DOUBLE) END AS sentiment,
        CASE WHEN line IS NULL OR regexp_full_match(line, '[{SPACE}]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed' WHEN ts IS NULL THEN 'no_time' END AS problem
    FROM objects)"""


HISTORY = _decode_lines(
    "(SELECT file_name, line_no, raw_line AS line FROM history_lines)"
)

TOPIC = _decode_lines(
    f"""(SELECT partition_id, msg_offset, {to_utc("appended_at")} AS appended_at, payload,
        decode(payload, 'replace') AS line FROM topic_messages)"""
)

ARCHIVE = f"""(
    SELECT record_id, {to_utc("created_at")} AS ts, text, CASE WHEN isfinite(sentiment) THEN sentiment END AS sentiment
    FROM scored_posts)"""

RECORD_FIELDS = """ts AS "timestamp",
    CASE WHEN problem IS NULL THEN text END AS text, CASE WHEN problem IS NULL THEN sentiment END AS sentiment"""
