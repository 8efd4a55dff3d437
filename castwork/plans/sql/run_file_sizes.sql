-- Run files in the landing directory with their UTF-8 byte length.
SELECT path, CAST(octet_length(encode(content)) AS BIGINT) AS length, modified_at
FROM landing_files WHERE suffix(path, '.tsv')
