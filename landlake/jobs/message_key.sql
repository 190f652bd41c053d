-- Message key of each strictly scanned document: UTF-8 of domain_filename.
WITH f AS (
    SELECT substr(path, 20) AS rel, try(decode(content)) AS text
    FROM text_files WHERE starts_with(path, '/srv/listings/docs/')
)
SELECT rel AS file_path,
       encode((CASE WHEN len(string_split(rel, '/')) > 1 THEN string_split(rel, '/')[-2] ELSE 'docs' END)
              || '_' || string_split(rel, '/')[-1]) AS key
FROM f
WHERE ends_with(string_split(rel, '/')[-1], '.txt') AND text IS NOT NULL
