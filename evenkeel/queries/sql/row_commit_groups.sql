-- The connected groups of buyers. Labels spread only from buyers without a smaller neighbour.
WITH RECURSIVE stored AS (SELECT buyer_id, sponsor_id FROM buyer_a UNION ALL SELECT buyer_id, sponsor_id FROM buyer_b),
nodes AS (SELECT buyer_id, count(*) = 1 AS one_sided FROM stored GROUP BY ALL),
directed AS (FROM stored WHERE sponsor_id IN (SELECT buyer_id FROM nodes)),
links AS (SELECT buyer_id, sponsor_id AS other FROM directed UNION SELECT sponsor_id, buyer_id FROM directed),
spread(buyer_id, origin) AS (
    SELECT buyer_id, buyer_id FROM nodes ANTI JOIN (FROM links WHERE other < buyer_id) USING (buyer_id)
    UNION SELECT other, origin FROM spread JOIN links USING (buyer_id) WHERE origin < other
)
SELECT buyer_id, group_id, count(*) OVER same_group AS group_size,
       count(*) FILTER (one_sided) OVER same_group AS one_sided_rows
FROM nodes JOIN (SELECT buyer_id, min(origin) AS group_id FROM spread GROUP BY ALL) USING (buyer_id)
WINDOW same_group AS (PARTITION BY group_id)
