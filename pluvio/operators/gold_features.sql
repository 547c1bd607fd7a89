-- Gold: next-day label and station time-series features over daily facts (DuckDB).
-- Input relation: silver.
WITH numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY date) AS rn
    FROM silver
    WHERE station_id NOT IN (
        SELECT station_id FROM silver GROUP BY station_id, date HAVING COUNT(*) > 1)
), feats AS (
    SELECT date, precip_mm, temp_min, temp_max, temp_avg, humidity_avg, pressure_avg, wind_speed,
           solar_radiation, station_id, codigo_ibge, municipio, lat, lon, altitude,
           LEAD(precip_mm) OVER w AS precip_tomorrow,
           CAST(COALESCE(LEAD(precip_mm) OVER w >= 1.0, FALSE) AS INTEGER) AS rain_tomorrow,
           LAG(precip_mm, 1) OVER w AS precip_lag_1d,
           LAG(precip_mm, 2) OVER w AS precip_lag_2d,
           CASE WHEN COUNT(*) OVER w3 = 3 THEN SUM(CAST(precip_mm AS DECIMAL(30,10))) OVER w3 END::DOUBLE AS precip_sum_3d,
           CASE WHEN COUNT(*) OVER w7 = 7 THEN SUM(CAST(precip_mm AS DECIMAL(30,10))) OVER w7 END::DOUBLE AS precip_sum_7d,
           CASE WHEN COUNT(*) OVER w7 = 7 THEN SUM(CASE WHEN precip_mm >= 1.0 THEN 1 ELSE 0 END) OVER w7 END::DOUBLE AS rain_days_7d,
           pressure_avg - LAG(pressure_avg) OVER w AS pressure_change_24h,
           (rn - COALESCE(MAX(CASE WHEN NOT COALESCE(precip_mm < 1.0, FALSE) THEN rn END) OVER wr, 0))::DOUBLE AS dry_days,
           CASE WHEN COUNT(temp_avg) OVER w3 = 3 THEN AVG(temp_avg) OVER w3 END AS temp_avg_3d,
           CASE WHEN COUNT(humidity_avg) OVER w3 = 3 THEN AVG(humidity_avg) OVER w3 END AS humidity_avg_3d,
           SIN(2 * PI() * DAYOFYEAR(date) / 365.25) AS day_of_year_sin,
           COS(2 * PI() * DAYOFYEAR(date) / 365.25) AS day_of_year_cos
    FROM numbered
    WINDOW w AS (PARTITION BY station_id ORDER BY date),
           w3 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w7 AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           wr AS (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM feats
WHERE precip_lag_2d IS NOT NULL AND precip_sum_7d IS NOT NULL AND pressure_change_24h IS NOT NULL
