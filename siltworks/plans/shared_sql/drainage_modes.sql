-- The 25 terms of the consolidation series: amplitude * cos(wave * depth) * exp(-wave^2 * time).
SELECT 4 / pi() * (-1) ^ (j - 1) / (2 * j - 1) AS amplitude, (2 * j - 1) * pi() / 2 AS wave
FROM range(1, 26) AS terms(j)
