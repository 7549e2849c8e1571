-- Each document without the lines in a run of three that occurred earlier in the corpus.
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, list(line) OVER three AS run FROM lines
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    FROM runs WHERE len(run) = 3 AND regexp_matches(array_to_string(run, ''), '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
),
covered AS (SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) AS place, true AS removed FROM later),
rest AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
           count(removed) AS lines_removed
    FROM lines LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, rest.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN rest USING (doc_id)
