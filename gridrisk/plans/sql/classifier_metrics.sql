-- AUC over all pairs of a positive and a negative row, and calibration, per split.
SELECT split, count(*) AS n, count(*) FILTER (target = 1) AS positives,
       (SELECT avg((sign(p.prob - q.prob) + 1) / 2)
        FROM scored_samples AS p JOIN scored_samples AS q USING (split)
        WHERE p.split = s.split AND p.target = 1 AND q.target = 0) AS auc,
       avg(pow(prob - target, 2)) AS brier, avg(prob) AS mean_prob
FROM scored_samples AS s GROUP BY split
