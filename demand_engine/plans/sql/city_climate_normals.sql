-- Monthly climate normals per city from observed daily weather.
WITH d AS (SELECT city, obs_date, avg(temperature) AS t, avg(precipitation) AS p
           FROM weather_daily GROUP BY city, obs_date)
SELECT city, month(obs_date)::INTEGER AS month, avg(t) AS temperature, avg(p) AS precipitation,
       count(DISTINCT obs_date) AS days
FROM d GROUP BY city, month(obs_date)
