-- Daily station facts from current hourly readings with catalog identity (DuckDB).
-- Input relations: current_hourly (as made by current_hourly_readings.sql), station_catalog.
WITH daily AS (
    SELECT station_id, date,
           COALESCE(SUM(CAST(precip AS DECIMAL(30,10))), 0)::DOUBLE AS precip_mm,
           MIN(temp_min) AS temp_min,
           MAX(temp_max) AS temp_max,
           SUM(CAST(temp AS DECIMAL(30,10)))::DOUBLE / COUNT(temp) AS temp_avg,
           SUM(CAST(humidity AS DECIMAL(30,10)))::DOUBLE / COUNT(humidity) AS humidity_avg,
           SUM(CAST(pressure AS DECIMAL(30,10)))::DOUBLE / COUNT(pressure) AS pressure_avg,
           SUM(CAST(wind AS DECIMAL(30,10)))::DOUBLE / COUNT(wind) AS wind_speed,
           ROUND_EVEN(COALESCE(SUM(CAST(radiation AS DECIMAL(30,10))), 0)::DOUBLE / 1000.0 * 100.0, 0) / 100.0 AS solar_radiation
    FROM current_hourly
    GROUP BY station_id, date
)
SELECT d.date, d.precip_mm, d.temp_min, d.temp_max, d.temp_avg, d.humidity_avg, d.pressure_avg,
       d.wind_speed, d.solar_radiation, d.station_id,
       COALESCE(c.codigo_ibge, 4300000) AS codigo_ibge,
       COALESCE(c.municipio, 'N/A') AS municipio,
       COALESCE(c.lat, -31.0) AS lat,
       COALESCE(c.lon, -52.0) AS lon,
       50.0::DOUBLE AS altitude
FROM daily d LEFT JOIN station_catalog c ON d.station_id = c.station_id
