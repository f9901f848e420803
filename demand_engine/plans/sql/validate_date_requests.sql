-- Parsed date, matched city, model year and first failing check of every date request.
WITH spellings AS (SELECT lower(trim(city)) AS city_key, trim(city) AS spelling, count(*) AS c
                   FROM centers WHERE city IS NOT NULL GROUP BY 1, 2),
dir AS (SELECT city_key, spelling AS city FROM (
          SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY c DESC, spelling) AS rn FROM spellings)
        WHERE rn = 1),
r AS (SELECT request_id, trim(date_text) AS dt, trim(city) AS ct, trim(model_year) AS yt, date_text, city, model_year,
             CASE WHEN regexp_matches(trim(date_text), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                  THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END AS d,
             CASE WHEN model_year IS NULL THEN 2025
                  WHEN regexp_matches(trim(model_year), '^[+-]?[0-9]{1,9}$') THEN CAST(trim(model_year) AS INTEGER) END AS y
      FROM date_requests)
SELECT r.request_id, r.d AS request_date, dir.city, r.y AS model_year,
       CASE WHEN r.date_text IS NULL OR r.dt = '' OR r.city IS NULL OR r.ct = '' THEN 'missing'
            WHEN r.d IS NULL THEN 'bad_date'
            WHEN dir.city IS NULL THEN 'unknown_city'
            WHEN r.y IS NULL OR r.y NOT BETWEEN 2020 AND 2050 THEN 'bad_year' END AS reject_reason
FROM r LEFT JOIN dir ON lower(r.ct) = dir.city_key
