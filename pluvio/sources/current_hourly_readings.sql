-- Current reading per station, date and hour of the landed feed (DuckDB).
-- Input relation: hourly_obs.
WITH keyed AS (
    SELECT station_id,
           TRY_CAST(TRY_STRPTIME(REPLACE(obs_date, '/', '-'), '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(SUBSTR(obs_hour, 1, 2) AS INTEGER) AS hour,
           source_file, ingested_at,
           precip, pressure, radiation, temp, temp_max, temp_min, humidity, wind, gust
    FROM hourly_obs
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY station_id, date, hour
        ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                 precip DESC NULLS LAST, pressure DESC NULLS LAST, radiation DESC NULLS LAST,
                 temp DESC NULLS LAST, temp_max DESC NULLS LAST, temp_min DESC NULLS LAST,
                 humidity DESC NULLS LAST, wind DESC NULLS LAST, gust DESC NULLS LAST) AS rn
    FROM keyed
    WHERE date IS NOT NULL
), parsed AS (
    SELECT station_id, date, hour, source_file, ingested_at,
        CASE WHEN regexp_full_match(REPLACE(TRIM(precip), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(precip), ',', '.') AS DOUBLE) END AS precip,
        CASE WHEN regexp_full_match(REPLACE(TRIM(pressure), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(pressure), ',', '.') AS DOUBLE) END AS pressure,
        CASE WHEN regexp_full_match(REPLACE(TRIM(radiation), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(radiation), ',', '.') AS DOUBLE) END AS radiation,
        CASE WHEN regexp_full_match(REPLACE(TRIM(temp), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(temp), ',', '.') AS DOUBLE) END AS temp,
        CASE WHEN regexp_full_match(REPLACE(TRIM(temp_max), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(temp_max), ',', '.') AS DOUBLE) END AS temp_max,
        CASE WHEN regexp_full_match(REPLACE(TRIM(temp_min), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(temp_min), ',', '.') AS DOUBLE) END AS temp_min,
        CASE WHEN regexp_full_match(REPLACE(TRIM(humidity), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(humidity), ',', '.') AS DOUBLE) END AS humidity,
        CASE WHEN regexp_full_match(REPLACE(TRIM(wind), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(wind), ',', '.') AS DOUBLE) END AS wind,
        CASE WHEN regexp_full_match(REPLACE(TRIM(gust), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(REPLACE(TRIM(gust), ',', '.') AS DOUBLE) END AS gust
    FROM ranked
    WHERE rn = 1
)
SELECT station_id, date, hour, source_file, ingested_at,
       NULLIF(precip, -9999) AS precip, NULLIF(pressure, -9999) AS pressure,
       NULLIF(radiation, -9999) AS radiation, NULLIF(temp, -9999) AS temp,
       NULLIF(temp_max, -9999) AS temp_max, NULLIF(temp_min, -9999) AS temp_min,
       NULLIF(humidity, -9999) AS humidity, NULLIF(wind, -9999) AS wind, NULLIF(gust, -9999) AS gust
FROM parsed
