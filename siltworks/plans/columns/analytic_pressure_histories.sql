-- uses: sampled_particles, drainage_modes
WITH factors AS (
    SELECT i::INT AS time_no, 10 ^ (-5 + 6 * i / 39) AS time_factor FROM range(40) AS places(i)
)
SELECT run_id, particle_id, depth, time_no, time_factor,
       sum(amplitude * cos(wave * depth) * exp(-wave * wave * time_factor)) AS pressure_norm
FROM sampled_particles, factors, drainage_modes
GROUP BY ALL
