-- The distinct pressure rows that hold a usable number.
SELECT DISTINCT * FROM pressures WHERE isfinite(pore_pressure)
