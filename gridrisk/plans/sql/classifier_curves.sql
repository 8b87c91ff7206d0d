-- The test rows at or above each distinct probability.
SELECT DISTINCT count(*) OVER above AS flagged, prob AS threshold,
       (sum(target) OVER above)::BIGINT AS tp, flagged - tp AS fp,
       tp / nullif(sum(target) OVER (), 0) AS recall,
       fp / nullif(sum(1 - target) OVER (), 0) AS fpr,
       tp / flagged AS precision, avg(target) OVER () AS base_rate
FROM scored_samples WHERE split = 'test'
WINDOW above AS (ORDER BY prob DESC)
