-- Every pixel compared with every site that has a code.
SELECT p.row_idx, p.col_idx, site_id,
       (p.row_idx - s.row_idx) * (p.row_idx - s.row_idx)
           + (p.col_idx - s.col_idx) * (p.col_idx - s.col_idx) AS dist2,
       s.code AS site_code, s.code = p.code AS agrees
FROM land_use_pixels AS p LEFT JOIN land_survey_sites AS s ON s.code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.row_idx, p.col_idx ORDER BY dist2, site_id) = 1
