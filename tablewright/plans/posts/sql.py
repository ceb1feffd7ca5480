"""DuckDB reference SQL for cross-checking the short-post queries that need no model training."""

from tablewright.operators.sql import describe

_WORD_PATTERN = r"'[^\t-\r\x{85}\p{Z}]+'"

POST_CSV_INGEST = "SELECT post_id, nullif(text, '') AS text, target FROM short_posts"

POST_DESCRIBE = describe("short_posts", ["post_id", "target"], ["text"])

POST_CLASS_BALANCE = """
SELECT target, count(*) AS posts, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM short_posts WHERE target IS NOT NULL GROUP BY target
"""


def _build_dense_histogram_sql(source_sql: str, group_by: str, bins: int) -> str:
    return f"""
WITH observed AS ({source_sql}), ranges AS (
    SELECT {group_by}, min(x)::DOUBLE - if(min(x) = max(x), 0.5, 0) AS lo, max(x)::DOUBLE + if(min(x) = max(x), 0.5, 0) AS hi
    FROM observed GROUP BY ALL
), counted AS (
    SELECT {group_by}, least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1})::INT AS bin_no, count(*) AS n
    FROM observed JOIN ranges USING ({group_by}) GROUP BY ALL
)
SELECT {group_by}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_start, lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_end,
       coalesce(n, 0) AS posts
FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges) LEFT JOIN counted USING ({group_by}, bin_no)
"""


POST_LENGTH_HISTOGRAMS = _build_dense_histogram_sql(
    f"""
    SELECT unnest(['chars', 'words']) AS measure, target,
           unnest([length(text), len(regexp_extract_all(text, {_WORD_PATTERN}))]) AS x
    FROM short_posts WHERE text IS NOT NULL AND target IN (0, 1)
    """,
    "measure, target",
    10,
)

_WORD_LENGTHS = f"""
SELECT target, length(array_to_string(words, '')) / len(words) AS x
FROM (SELECT target, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM short_posts WHERE target IN (0, 1))
WHERE len(words) > 0
"""

POST_WORD_LENGTH_HISTOGRAM = f"""
SELECT *, posts / sum(posts) OVER (PARTITION BY target) / (bin_end - bin_start) AS density
FROM ({_build_dense_histogram_sql(_WORD_LENGTHS, "target", 50)})
"""

POST_WORD_LENGTH_DENSITY = f"""
WITH observed AS ({_WORD_LENGTHS}), classes AS (
    SELECT target, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
    FROM observed GROUP BY target HAVING min(x) < max(x)
), points AS (
    SELECT target, h, point_no, lo - 3 * h + point_no * (hi - lo + 6 * h) / 199 AS word_length
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM classes)
)
SELECT target, point_no, word_length, if(estimate < 1e-12, 0, estimate) AS density
FROM (
    SELECT target, point_no, word_length, avg(exp(-pow((word_length - x) / h, 2) / 2) / h / sqrt(2 * pi())) AS estimate
    FROM points JOIN observed USING (target) GROUP BY ALL
)
"""

# DuckDB lowercases per character, so handle Unicode's two special cases (final sigma and dotted I) explicitly.
POST_CLEAN_TEXT = r"""
SELECT post_id, regexp_replace(trim(lower(spelt), ' '), 'http.*', '') AS clean_text
FROM (
    SELECT post_id, regexp_replace(text, '[^\p{L}\p{N} ]', '', 'g') AS letters,
           replace(regexp_replace(letters, '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'), 'İ', 'i' || chr(775))
               AS spelt
    FROM short_posts WHERE text IS NOT NULL
)
"""

POST_LEMMAS = f"""
WITH pieces AS (
    SELECT post_id, unnest(string_split(clean_text, ' ')) AS token,
           generate_subscripts(string_split(clean_text, ' '), 1) AS place
    FROM ({POST_CLEAN_TEXT})
), stop_words AS (
    SELECT word FROM word_lexicon WHERE is_stop
), marked AS (
    SELECT post_id, place, token, coalesce(lemma, token) AS base,
           token <> '' AND token NOT IN (FROM stop_words) AND coalesce(lemma, token) NOT IN (FROM stop_words) AS kept
    FROM pieces LEFT JOIN word_lexicon ON word = token
)
SELECT post_id, coalesce(string_agg(base, ' ' ORDER BY place) FILTER (kept), '') AS lemma_text,
       count(*) FILTER (kept)::INT AS kept_tokens, count(*) FILTER (token <> '' AND NOT kept)::INT AS dropped_tokens
FROM marked GROUP BY post_id
"""

POST_TEXT_FREQUENCIES = (
    f"SELECT lemma_text, count(*) AS posts FROM ({POST_LEMMAS}) GROUP BY lemma_text"
)

POST_WORDS = f"""
SELECT post_id, unnest(string_split(lemma_text, ' ')) AS word,
       generate_subscripts(string_split(lemma_text, ' '), 1) AS place
FROM ({POST_LEMMAS})
"""

POST_VOCABULARY = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, min([post_id, place]))::INT AS word_id, word, count(*) AS occurrences
FROM ({POST_WORDS}) WHERE word <> '' GROUP BY word QUALIFY word_id < 1000
"""

POST_PADDED_SEQUENCES = f"""
SELECT post_id, len(ids)::INT AS known_tokens, max(len(ids)) OVER ()::INT AS padded_length,
       coalesce(array_to_string(list_resize(ids, padded_length, 0), ' '), '') AS token_ids
FROM (
    SELECT post_id, coalesce(list(word_id ORDER BY place) FILTER (word_id IS NOT NULL), []) AS ids
    FROM ({POST_WORDS}) LEFT JOIN ({POST_VOCABULARY}) USING (word) GROUP BY post_id
)
"""
