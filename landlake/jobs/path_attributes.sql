-- Domain, file name and root-relative path of every listed file.
SELECT path,
       CASE WHEN len(string_split(substr(path, 20), '/')) > 1
            THEN string_split(substr(path, 20), '/')[-2] ELSE 'docs' END AS domain,
       string_split(substr(path, 20), '/')[-1] AS filename,
       substr(path, 20) AS file_path
FROM text_files
WHERE starts_with(path, '/srv/listings/docs/')
