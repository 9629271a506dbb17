-- uses: pairs, column_snapshots, drainage_modes
WITH points AS (
    SELECT DISTINCT run_id, wanted_time, y, pore_pressure
    FROM pairs JOIN column_snapshots USING (run_id, sim_time)
    WHERE isfinite(y) AND isfinite(pore_pressure)
)
SELECT run_id, wanted_time, 'simulated' AS series,
       row_number() OVER (PARTITION BY run_id, wanted_time ORDER BY y, pore_pressure) - 1 AS point_no,
       y + 1 AS depth, pore_pressure / -10000 AS pressure_norm
FROM points
UNION ALL
SELECT run_id, wanted_time, 'analytical', point_no, point_no / 40,
       sum(if(point_no = 40, 0, amplitude * cos(wave * point_no / 40) * exp(-wave * wave * wanted_time)))
FROM (SELECT DISTINCT run_id, wanted_time FROM points), range(41) AS d(point_no), drainage_modes
GROUP BY run_id, wanted_time, point_no
