-- One row per distinct trip (feed plus the nine raw values) with its first batch and line count (DuckDB).
SELECT feed, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
       DepartureStation, ArrivalStation, Delay, min(batch) AS first_batch, count(*) AS lines
FROM trip_rows
GROUP BY ALL
