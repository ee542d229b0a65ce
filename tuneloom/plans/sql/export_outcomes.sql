-- Every exported file with its outcome and, if it is loaded, its JSON records.
WITH files AS (
    SELECT file_path,
           len(string_split(file_path, '/')) = 2
               AND ends_with(file_path, '.json')
               AND contains(lower(split_part(file_path, '/', 2)), 'audio') AS wanted,
           CASE WHEN json_type(TRY_CAST(file_text AS JSON)) = 'ARRAY'
                THEN json_extract(TRY_CAST(file_text AS JSON), '$[*]') END AS records
    FROM export_files
), judged AS (
    SELECT *,
           CASE WHEN NOT wanted THEN 'ignored'
                WHEN len(list_filter(records, lambda r: json_type(r) = 'OBJECT')) = len(records) THEN 'loaded'
                ELSE 'rejected' END AS outcome
    FROM files
)
SELECT file_path, outcome, CASE WHEN outcome = 'loaded' THEN records END AS records
FROM judged
