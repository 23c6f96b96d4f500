-- A vehicle's trip and its next one from the same station, on the same route and day (DuckDB).
WITH trips AS (
    SELECT DISTINCT ON (trip_id) *,
           nullif(lower(regexp_replace(route, '^\s+|\s+$', '', 'g')), '') AS r,
           nullif(lower(regexp_replace(departure_station, '^\s+|\s+$', '', 'g')), '') AS f,
           nullif(lower(regexp_replace(arrival_station, '^\s+|\s+$', '', 'g')), '') AS t
    FROM vehicle_trips WHERE vehicle IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, vehicle ORDER BY departed_at, trip_id) AS n FROM trips
)
SELECT a.feed, a.vehicle, a.r AS route, a.t AS station, a.departed_at::DATE AS day, a.trip_id AS arriving_trip,
       b.trip_id AS leaving_trip, date_diff('microsecond', a.arrived_at, b.departed_at) / 60e6 AS dwell_minutes
FROM numbered a JOIN numbered b
  ON b.feed = a.feed AND b.vehicle = a.vehicle AND b.n = a.n + 1 AND b.f = a.t AND b.r = a.r
 AND b.departed_at >= a.arrived_at AND b.departed_at::DATE = a.departed_at::DATE
