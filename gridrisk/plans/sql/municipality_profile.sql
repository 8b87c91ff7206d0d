-- Every listed municipality with its fires, its nodes and their mean risk on one day.
SELECT s.*,
       (SELECT count(*) FROM fire_municipality WHERE municipality_id = s.municipality_id) AS fires,
       (SELECT count(*) FROM static_node_features WHERE municipality_id = s.municipality_id) nodes,
       (SELECT avg(prob) FROM node_day_risk
        WHERE municipality_id = s.municipality_id AND date = '2023-07-15') AS avg_risk
FROM first_statistics AS s
