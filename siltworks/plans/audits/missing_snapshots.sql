SELECT run_id, sim_time, min(timestep) AS timestep, bool_or(source = 'index') AS in_index,
       bool_or(source = 'positions') AS has_positions, bool_or(source = 'pressures') AS has_pressures
FROM (
    SELECT run_id, sim_time, timestep, 'index' AS source FROM timesteps
    UNION SELECT run_id, sim_time, NULL, 'positions' FROM positions
    UNION SELECT run_id, sim_time, NULL, 'pressures' FROM pressures
)
GROUP BY run_id, sim_time
HAVING count(DISTINCT source) < 3
