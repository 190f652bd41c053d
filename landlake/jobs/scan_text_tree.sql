-- Strict scan: .txt files that are valid UTF-8, with CRLF and CR turned into LF.
WITH f AS (
    SELECT substr(path, 20) AS rel, try(decode(content)) AS text
    FROM text_files WHERE starts_with(path, '/srv/listings/docs/')
)
SELECT rel AS file_path,
       CASE WHEN len(string_split(rel, '/')) > 1 THEN string_split(rel, '/')[-2] ELSE 'docs' END AS domain,
       string_split(rel, '/')[-1] AS filename,
       regexp_replace(text, '\r\n?', chr(10), 'g') AS content
FROM f
WHERE ends_with(string_split(rel, '/')[-1], '.txt') AND text IS NOT NULL
