-- Dropped rows and class balance per split.
SELECT split, count(*) FILTER (NOT complete) AS dropped,
       count(*) FILTER (complete AND target = 1) AS positives,
       count(*) FILTER (complete AND target = 0) AS negatives,
       avg(target) FILTER (complete) AS base_rate
FROM (SELECT unnest(['train', 'val', 'test']) AS split) LEFT JOIN split_samples USING (split)
GROUP BY split
