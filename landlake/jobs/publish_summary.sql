-- Files named *.txt under the root, and those of them that are valid UTF-8 and so are sent.
WITH f AS (
    SELECT string_split(substr(path, 20), '/')[-1] AS filename, try(decode(content)) AS text
    FROM text_files WHERE starts_with(path, '/srv/listings/docs/')
)
SELECT count(*) FILTER (WHERE ends_with(filename, '.txt')) AS found,
       count(*) FILTER (WHERE ends_with(filename, '.txt') AND text IS NOT NULL) AS sent
FROM f
