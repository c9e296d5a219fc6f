-- feed
, good AS (SELECT * FROM akas_recs WHERE NOT is_bad),
newest AS (SELECT titleId, max(snapshot_at) AS snapshot_at FROM good GROUP BY titleId)
SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle
FROM title_akas WHERE titleId NOT IN (SELECT titleId FROM newest)
UNION ALL
SELECT g.titleId, g.ordering, g.title, g.region, g.language, g.types, g.attributes, g.isOriginalTitle
FROM good g JOIN newest n ON n.titleId = g.titleId AND n.snapshot_at = g.snapshot_at
