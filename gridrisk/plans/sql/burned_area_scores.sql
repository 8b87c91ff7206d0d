-- Each usable fire led through every saved tree, one level at a time.
WITH RECURSIVE walk (event_id, tree_id, position) AS (
    SELECT sample_id, tree_id, 0
    FROM split_samples JOIN area_model ON complete AND target = 1 AND burned_area_ha >= 0
    UNION ALL
    SELECT event_id, tree_id, 2 * position + if(value < thresholds[position + 1], 1, 2)
    FROM walk JOIN area_model USING (tree_id)
    JOIN term_values ON target = 1 AND sample_id = event_id AND term = features[position + 1])
SELECT event_id, split, ln(1 + any_value(burned_area_ha)) AS actual,
       sum(leaves[position - 6]) AS predicted
FROM walk JOIN area_model USING (tree_id) JOIN split_samples ON target = 1 AND sample_id = event_id
WHERE position >= 7 GROUP BY event_id, split
