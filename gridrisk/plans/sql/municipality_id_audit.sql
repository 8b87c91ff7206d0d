-- Every id with its rows in both tables and its standard spelling.
WITH ids AS (
    SELECT municipality_id, count(*) FILTER (mapped) AS features,
           count(*) FILTER (NOT mapped) AS stat_rows,
           CASE WHEN municipality_id SIMILAR TO ' *[Mm][Uu][Nn]_[0-9]+ *'
                THEN ltrim(trim(municipality_id)[5:], '0') END AS digits
    FROM (SELECT municipality_id, true AS mapped FROM municipalities
          UNION ALL SELECT municipality_id, false FROM socioeconomic)
    WHERE municipality_id IS NOT NULL GROUP BY municipality_id)
SELECT *, (features = 0 AND standard_id IN (SELECT municipality_id FROM municipalities)) IS TRUE
              AS repairable
FROM (SELECT * EXCLUDE (digits), 'MUN_' || repeat('0', 3 - len(digits)) || digits AS standard_id
      FROM ids)
