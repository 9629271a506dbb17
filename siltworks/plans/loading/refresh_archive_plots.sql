-- uses: listing_lines, dump_records
WITH entries AS (
    SELECT run_id, timestep, try_cast(time_text AS DOUBLE) AS sim_time
    FROM (
        SELECT *, try_cast(regexp_extract(line, '(\d+): (.*)', 1) AS INT) AS timestep,
               trim(regexp_extract(line, '(\d+): (.*)', 2), E' \t\r\n') AS time_text
        FROM listing_lines
        WHERE kind = 'timesteps'
    )
    WHERE timestep IS NOT NULL AND isfinite(sim_time)
      AND regexp_full_match(time_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    QUALIFY row_number() OVER (PARTITION BY run_id, timestep ORDER BY listed_at DESC, listing_id DESC, line_no DESC) = 1
),
records AS (
    SELECT var_name, run_id, sim_time, patch, matl, particle_id, readings[IF(var_name = 'p.x', 2, 1)] AS reading
    FROM dump_records
    QUALIFY row_number() OVER (
        PARTITION BY var_name, run_id, sim_time, particle_id ORDER BY extracted_at DESC, dump_id DESC, line_no DESC
    ) = 1
),
given AS (
    SELECT 'p.x' AS var_name, run_id, sim_time, patch, matl, particle_id, y AS reading FROM positions
    UNION ALL
    SELECT 'p.porepressure', run_id, sim_time, patch, matl, particle_id, pore_pressure FROM pressures
),
particles AS (
    SELECT false AS loaded, * FROM given
    UNION ALL
    SELECT true, * FROM given ANTI JOIN records USING (var_name, run_id, sim_time, particle_id)
    UNION ALL
    SELECT true, * FROM records
),
chosen AS (
    SELECT loaded, run_id, wanted_time, min(sim_time) AS sim_time
    FROM (
        SELECT false AS loaded, run_id, sim_time FROM timesteps
        UNION ALL
        SELECT true, run_id, sim_time FROM timesteps ANTI JOIN entries USING (run_id, timestep)
        UNION ALL
        SELECT true, run_id, sim_time FROM entries
    )
    JOIN runs USING (run_id)
    JOIN unnest([0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0]::DOUBLE[]) AS w(wanted_time) ON sim_time >= wanted_time
    WHERE setup = 'column'
    GROUP BY ALL
)
SELECT run_id, sim_time, y, pore_pressure, pore_pressure / -10000 AS pressure_norm, y + 1 AS depth_norm,
       CASE WHEN bool_and(loaded) THEN 'added' WHEN bool_or(loaded) THEN 'kept' ELSE 'removed' END AS change
FROM (SELECT *, reading AS y FROM particles WHERE var_name = 'p.x')
JOIN (SELECT *, reading AS pore_pressure FROM particles WHERE var_name = 'p.porepressure')
    USING (loaded, run_id, sim_time, patch, matl, particle_id)
JOIN chosen USING (loaded, run_id, sim_time)
WHERE isfinite(y) AND isfinite(pore_pressure)
GROUP BY run_id, sim_time, y, pore_pressure
