-- Every trip line, values as text exactly as given (DuckDB).
SELECT feed, batch, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers,
       DepartureStation, ArrivalStation, Delay
FROM trip_rows
