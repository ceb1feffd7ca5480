"""DuckDB reference SQL for cross-checking the music queries that need no sampling or MIDI decoding."""

MIDI_FOLDER_SCAN = """
SELECT split_part(path, '/', 1) AS theme, split_part(path, '/', 2) AS file_name,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM midi_files WHERE regexp_full_match(path, '[^./][^/]*/[^./][^/]*') AND octet_length(content) > 0
"""

# Explode each note to one row for each of the 16 segments that could contain it.
_COMMON_CTES = """
WITH notes AS (
    SELECT theme, seq_id, track, start_sec, pitch, max(end_sec) FILTER (isfinite(end_sec)) AS end_sec,
           floor(start_sec / 2)::BIGINT AS bar, if(theme = 'dance', -1, track) AS part
    FROM song_notes WHERE isfinite(start_sec) AND start_sec >= 0 AND (theme <> 'dance' OR track IN (0, 1, 2))
    GROUP BY theme, seq_id, track, start_sec, pitch
), placed AS (
    SELECT *, bar - unnest(range(16)) AS start_bar FROM notes
), segments AS (
    SELECT theme, seq_id, part, start_bar, count(*) AS note_count,
           count(*) FILTER (track = 0) AS melody_notes, count(*) FILTER (track = 1) AS bass_notes,
           count(*) FILTER (track = 2) AS drum_notes,
           string_agg(pitch, ' ' ORDER BY track, start_sec, pitch) AS pitches,
           list([if(theme = 'dance', track, 0), start_sec - 2 * start_bar, pitch] ORDER BY track, start_sec, pitch)
               AS content
    FROM placed GROUP BY theme, seq_id, part, start_bar
    HAVING count(DISTINCT (track, bar)) = if(theme = 'dance', 48, 16)
), unique_segments AS (
    SELECT theme, seq_id, part, start_bar, note_count, count(*) OVER (PARTITION BY theme, seq_id, content) AS copies
    FROM segments QUALIFY row_number() OVER (PARTITION BY theme, seq_id, content ORDER BY start_bar, part) = 1
)
"""

MELODY_SEGMENTS = f"""{_COMMON_CTES}
SELECT theme, seq_id, part AS track, start_bar, note_count, pitches FROM segments WHERE theme <> 'dance'
"""

TRIO_SEGMENTS = f"""{_COMMON_CTES}
SELECT seq_id, start_bar, melody_notes, bass_notes, drum_notes, pitches FROM segments WHERE theme = 'dance'
"""

THEME_UNIQUE_SEGMENTS = f"""{_COMMON_CTES}
SELECT theme, seq_id, part AS track, start_bar, if(theme = 'dance', 'trio', 'melody') AS kind, note_count, copies
FROM unique_segments
"""

SEGMENT_CONCATENATION = f"""{_COMMON_CTES}
SELECT theme, seq_id, slot, track, pitch, start_sec - 2 * start_bar + 32 * slot AS start_sec,
       if(end_sec IS NULL, NULL, least(end_sec - 2 * start_bar + 32 * slot, 32 * (slot + 1))) AS end_sec
FROM (
    SELECT *, row_number() OVER (PARTITION BY theme, seq_id ORDER BY start_bar, part) - 1 AS slot FROM unique_segments
)
JOIN placed USING (theme, seq_id, part, start_bar)
"""

EMBEDDING_INTERPOLATION = """
WITH pairs AS (
    SELECT vec_id AS start_id, lead(vec_id) OVER by_id AS end_id,
           embedding::DOUBLE[] AS a, (lead(embedding) OVER by_id)::DOUBLE[] AS b
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    WINDOW by_id AS (PARTITION BY label ORDER BY vec_id) QUALIFY len(a) = len(b)
), steps AS (
    SELECT *, unnest([0, 1, 2]) AS step_no,
           if(norms = 0, 0, acos(greatest(-1, least(1, list_dot_product(a, b) / norms)))) AS w
    FROM (SELECT *, sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b)) AS norms FROM pairs)
)
SELECT start_id, end_id, step_no, dim::INT AS dim,
       if(sin(w) < 1e-6, (1 - t) * x + t * y, (sin((1 - t) * w) * x + sin(t * w) * y) / sin(w)) AS component
FROM (SELECT *, step_no / 2 AS t, unnest(range(len(a))) AS dim, unnest(a) AS x, unnest(b) AS y FROM steps)
"""
