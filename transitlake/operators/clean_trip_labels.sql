-- Clean labels of mode, route and both stations for every line (DuckDB).
SELECT feed, batch,
       nullif(lower(regexp_replace(TransportType, '^\s+|\s+$', '', 'g')), '') AS mode,
       nullif(lower(regexp_replace(Route, '^\s+|\s+$', '', 'g')), '') AS route,
       nullif(lower(regexp_replace(DepartureStation, '^\s+|\s+$', '', 'g')), '') AS departure_station,
       nullif(lower(regexp_replace(ArrivalStation, '^\s+|\s+$', '', 'g')), '') AS arrival_station
FROM trip_rows
