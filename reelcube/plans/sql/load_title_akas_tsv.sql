-- feed
SELECT file_path, line_no, snapshot_at, titleId, ordering, title, region, language, types, attributes,
       isOriginalTitle
FROM akas_recs WHERE NOT is_bad
