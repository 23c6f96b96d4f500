"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a session and the folder holding ``trip_rows``,
``batch_periods``, ``zone_files`` and ``weather_alerts`` and returns a lazy
DataFrame; nothing runs until the caller writes or collects it. The jobs are
thin: they load the tables they need and call the operator of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import clock, labels
from transitlake.functions.casting import cast_trips as _cast
from transitlake.operators import (catalogue, enrich, graph, history, journeys, learning, lifecycle, periods, reports,
                                   route_effects, sketches, trips, weather, zones)
from transitlake.session import load_table, run_folder


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "trip_rows")


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "weather_alerts")


def _periods(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "batch_periods")


# Typing and enrichment -------------------------------------------------------

def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every trip line and write its batch to a new processed area; return what was written."""
    return lifecycle.write_enriched(spark, _trips(spark, folder), run_folder(spark, "enriched") + "/processed")


def attach_route_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip line enriched, with the statistics of its route in its batch; nothing is written."""
    return enrich.enrich_trips(_trips(spark, folder))


def cast_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _cast(_trips(spark, folder)).select(
        "feed", "batch", "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime",
        "Passengers", "DepartureStation", "ArrivalStation", "Delay")


def normalize_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.normalize_arrival(_trips(spark, folder))


def derive_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed line with its derived columns, before route statistics."""
    return enrich.derive_trip_columns(_cast(_trips(spark, folder))).select(
        *enrich.PROCESSED_COLUMNS[:15], "feed", "batch")


def date_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of month of every line's typed date."""
    typed = _cast(_trips(spark, folder))
    return typed.select("feed", "batch", "Date", F.year("Date").alias("Year"),
                        F.month("Date").alias("Month"), F.dayofmonth("Date").alias("Day"))


def parse_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Hour and minute of both clocks of every line (null when unparsable)."""
    return enrich.with_clocks(_trips(spark, folder)).select(
        "feed", "batch", "DepartureTime", "ArrivalTime",
        F.col("_dh").alias("departure_hour"), F.col("_dm").alias("departure_minute"),
        F.col("_ah").alias("arrival_hour"), F.col("_am").alias("arrival_minute"))


def format_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Both clocks of every line rewritten zero-padded ``HH:mm`` (hours unwrapped)."""
    c = enrich.with_clocks(_trips(spark, folder))
    return c.select("feed", "batch", "DepartureTime", "ArrivalTime",
                    clock.format_clock(F.col("_dh"), F.col("_dm")).alias("departure_clock"),
                    clock.format_clock(F.col("_ah"), F.col("_am")).alias("arrival_clock"))


def elapsed_clock(spark: SparkSession, folder: str) -> DataFrame:
    """CurrentDelay of every line: repaired arrival minus departure as ``HH:mm``."""
    return enrich.with_clocks(_trips(spark, folder)).select(
        "feed", "batch", "DepartureTime", "ArrivalTime",
        clock.format_duration(F.col("_journey")).alias("CurrentDelay"))


def delay_category(spark: SparkSession, folder: str) -> DataFrame:
    """CategoryLate of every line, from the minute part of its journey time."""
    return enrich.with_clocks(_trips(spark, folder)).select(
        "feed", "batch", "DepartureTime", "ArrivalTime",
        labels.delay_category(F.pmod(F.col("_journey"), F.lit(60))).alias("CategoryLate"))


def peak_label(spark: SparkSession, folder: str) -> DataFrame:
    """PeakHours of every line, from its typed passenger count."""
    return _cast(_trips(spark, folder)).select(
        "feed", "batch", "Passengers", labels.peak_label(F.col("Passengers")).alias("PeakHours"))


def route_average_delay(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.route_statistics(_cast(_trips(spark, folder))).select(
        "feed", "batch", "Route", "AverageDelay")


def route_average_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.route_statistics(_cast(_trips(spark, folder))).select(
        "feed", "batch", "Route", "AveragePassengers")


def route_total_delay(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.route_statistics(_cast(_trips(spark, folder))).select(
        "feed", "batch", "Route", "TotalTrips")


def route_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.route_batch_stats(_trips(spark, folder))


def route_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.route_trip_count(_trips(spark, folder))


def recorded_delay_category(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.recorded_delay_category(_trips(spark, folder))


def true_elapsed_time(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.true_elapsed_time(_trips(spark, folder))


def peak_hours_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.peak_hours_by_hour(_trips(spark, folder))


def route_stats_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.route_stats_all_batches(_trips(spark, folder))


def category_late_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.category_late_counts(_trips(spark, folder))


def peak_share_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.peak_share_by_route(_trips(spark, folder))


# Line-level checks -----------------------------------------------------------

def clean_trip_labels(spark: SparkSession, folder: str) -> DataFrame:
    return trips.clean_trip_labels(_trips(spark, folder))


def dedup_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct trips table, from which the trip reports can start."""
    return trips.write_distinct_trips(_trips(spark, folder), run_folder(spark, "trips") + "/trips")


def duplicate_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    return trips.duplicate_file_detection(_trips(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return trips.data_quality_report(_trips(spark, folder))


def validate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its failing fields, after filing valid lines as typed
    trips and the others in quarantine (see ``trips.quarantine_lines``)."""
    lines, _ = trips.quarantine_lines(_trips(spark, folder), run_folder(spark, "validated"))
    return lines


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: lines filed as typed trips and lines quarantined."""
    _, counts = trips.quarantine_lines(_trips(spark, folder), run_folder(spark, "validated"))
    return counts


def late_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return trips.late_trip_rows(_trips(spark, folder), _periods(spark, folder))


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return trips.period_coverage(_trips(spark, folder), _periods(spark, folder))


def late_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    return trips.late_batch_report(_trips(spark, folder), _periods(spark, folder))


def night_departures(spark: SparkSession, folder: str) -> DataFrame:
    return trips.night_departures(_trips(spark, folder))


def short_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    return trips.short_turnarounds(_trips(spark, folder))


def circular_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trips.circular_trips(_trips(spark, folder))


def arrivals_after_midnight(spark: SparkSession, folder: str) -> DataFrame:
    return trips.arrivals_after_midnight(_trips(spark, folder))


def feed_overview(spark: SparkSession, folder: str) -> DataFrame:
    return trips.feed_overview(_trips(spark, folder))


# Reports ---------------------------------------------------------------------

def daily_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_route_delay(_trips(spark, folder))


def delay_category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_category_distribution(_trips(spark, folder))


def station_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_pair_flows(_trips(spark, folder))


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_activity(_trips(spark, folder))


def busiest_stations_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_stations_top_k(_trips(spark, folder))


def worst_routes_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_routes_top_k(_trips(spark, folder))


def mode_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_share_monthly(_trips(spark, folder))


def monthly_route_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_route_trend(_trips(spark, folder))


def rolling_route_delay_7d(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_route_delay_7d(_trips(spark, folder))


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_load_profile(_trips(spark, folder))


def route_delay_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_delay_cube(_trips(spark, folder))


def route_headways(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_headways(_trips(spark, folder))


def exact_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exact_delay_percentiles(_trips(spark, folder))


def station_delay_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_delay_hotspots(_trips(spark, folder))


def journey_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.journey_time_histogram(_trips(spark, folder))


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_histogram(_trips(spark, folder))


def delay_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_by_weekday(_trips(spark, folder))


def congestion_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.congestion_rollup(_trips(spark, folder))


def delay_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delay_anomaly_days(_trips(spark, folder))


def trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch into a new trip history, in two loads as if they were delivered apart."""
    lines, root = _trips(spark, folder), run_folder(spark, "history")
    half = F.pmod(F.xxhash64("feed", "batch"), F.lit(2))
    for n in (0, 1):
        history.load_batches(spark, root, lines.where(half == n))
    return history.read_history(spark, root)


# Movements in time -------------------------------------------------------------

def network_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.network_peak_load(_trips(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.missed_connections(_trips(spark, folder))


def disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.disruption_episodes(_trips(spark, folder))


def fleet_requirement(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.fleet_requirement(_trips(spark, folder))


def station_dwell_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.station_dwell_pairs(load_table(spark, folder, "vehicle_trips"))


def month_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.month_restatement(_trips(spark, folder))


# Sketches and samples --------------------------------------------------------

def approx_distinct_station_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_station_pairs(_trips(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_delay_quantiles(_trips(spark, folder))


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_routes(_trips(spark, folder))


def stratified_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A sample per feed and route, in a case-sensitive session of its own.

    The result holds both ``route`` and ``Route``, which the caller's session
    could not write.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return sketches.stratified_trip_sample(_trips(session, folder))


# Station networks and learning -----------------------------------------------

def station_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_components(_trips(spark, folder))


def fastest_station_times(spark: SparkSession, folder: str) -> DataFrame:
    return graph.fastest_station_times(_trips(spark, folder))


def weather_day_detection(spark: SparkSession, folder: str) -> DataFrame:
    return learning.weather_day_detection(_trips(spark, folder), _alerts(spark, folder))


def delay_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return learning.delay_prediction(_trips(spark, folder), _alerts(spark, folder))


def delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table of delay models to a new folder."""
    return learning.delay_features(_trips(spark, folder), _alerts(spark, folder), run_folder(spark, "delay-features"))


def fair_route_delay(spark: SparkSession, folder: str) -> DataFrame:
    return route_effects.fair_route_delay(_trips(spark, folder))


def passenger_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.passenger_demand_forecast(_trips(spark, folder), _periods(spark, folder))


# Weather ---------------------------------------------------------------------

def alert_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return weather.alert_lateness(_alerts(spark, folder))


def weather_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_day_summary(_alerts(spark, folder))


def flag_weather_trips(spark: SparkSession, folder: str) -> DataFrame:
    return weather.flag_weather_trips(_trips(spark, folder), _alerts(spark, folder))


def weather_delay_impact(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_delay_impact(_trips(spark, folder), _alerts(spark, folder))


# Storage areas -----------------------------------------------------------------

def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "zone_files")


def raw_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return zones.raw_manifest(_listing(spark, folder))


def processed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return zones.processed_manifest(_listing(spark, folder))


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    return zones.pending_batches(_listing(spark, folder))


def completed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return zones.completed_batches(_listing(spark, folder))


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    return zones.batch_status(_listing(spark, folder))


def zone_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return zones.zone_batch_counts(_listing(spark, folder))


def retention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return zones.retention_candidates(_listing(spark, folder))


def retention_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    return zones.retention_keep_latest(_listing(spark, folder))


def archive_processed(spark: SparkSession, folder: str) -> DataFrame:
    return zones.archive_plan(_listing(spark, folder), zones.PROCESSED)


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    return zones.archive_plan(_listing(spark, folder), zones.RAW)


def archive_name(spark: SparkSession, folder: str) -> DataFrame:
    """The archive name every live file would get at the default run time."""
    live = _listing(spark, folder).where(F.col("area").isin(zones.RAW, zones.PROCESSED))
    return live.select("area", "feed", "name", labels.archive_name(
        F.to_timestamp(F.lit(zones.DEFAULT_RUN_TS)), F.col("name")).alias("archive_name"))


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    return zones.header_check(_listing(spark, folder))


def out_of_order_files(spark: SparkSession, folder: str) -> DataFrame:
    return zones.out_of_order_files(_listing(spark, folder))


def purge_processed_raw(spark: SparkSession, folder: str) -> DataFrame:
    return zones.purge_processed_raw(_listing(spark, folder), _trips(spark, folder))


# Periods and synthetic batches ---------------------------------------------------

def period_days(spark: SparkSession, folder: str) -> DataFrame:
    return periods.period_days(_periods(spark, folder))


def sample_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    return periods.sample_weather_days(_periods(spark, folder))


def generate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one batch per configured period into a new raw area and read it back."""
    lines = periods.generate_trips(_periods(spark, folder))
    return lifecycle.write_raw_batches(spark, lines, run_folder(spark, "generated") + "/raw")


def trip_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 line slots of every day of every batch period, with the bad-weather flag."""
    return periods.trip_slots(_periods(spark, folder))


def draw_trip_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot's uniform attribute draws, before any injected anomaly."""
    return periods.draw_trip_attributes(periods.trip_slots(_periods(spark, folder)))


def _drawn(spark: SparkSession, folder: str, column: str) -> DataFrame:
    attrs = periods.draw_trip_attributes(periods.trip_slots(_periods(spark, folder)))
    return attrs.withColumn(f"drawn_{column}", F.col(column))


def inject_night_buses(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot's drawn departure hour and the hour after night buses are injected."""
    return periods.inject_night_buses(_drawn(spark, folder, "hour")).select(
        *periods.SLOT_KEY, "TransportType", "drawn_hour", "hour")


def inject_short_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot's drawn ride and the ride after short trips are injected."""
    return periods.inject_short_trips(_drawn(spark, folder, "ride")).select(
        *periods.SLOT_KEY, "drawn_ride", "ride")


def inject_weather_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot's drawn delay and the delay after bad-weather days add theirs."""
    return periods.inject_weather_delay(_drawn(spark, folder, "Delay")).select(
        *periods.SLOT_KEY, "bad_weather", "drawn_Delay", "Delay")


def inject_reroutes(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot's drawn route and the route after bad-weather redraws."""
    return periods.inject_reroutes(_drawn(spark, folder, "route")).select(
        *periods.SLOT_KEY, "bad_weather", "drawn_route", "route")


def add_clock_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Every generated slot's departure, ride and delay, and the arrival clock they add up to."""
    drawn = periods.draw_trip_attributes(periods.trip_slots(_periods(spark, folder)))
    for step in (periods.inject_reroutes, periods.inject_night_buses,
                 periods.inject_short_trips, periods.inject_weather_delay):
        drawn = step(drawn)
    return drawn.select(*periods.SLOT_KEY, "hour", "minute", "ride", "Delay",
                        periods.add_clock_minutes(F.col("hour"), F.col("minute"), F.col("ride"),
                                                  F.col("Delay")).alias("ArrivalTime"))


def write_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write every trip line into CSV batch files of a new raw area and read them back."""
    return lifecycle.write_raw_batches(spark, _trips(spark, folder),
                                       run_folder(spark, "raw") + "/raw")


# Catalogue ----------------------------------------------------------------------

def data_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Describe every column of the source tables in a new catalogue table."""
    names = ("trip_rows", "batch_periods", "zone_files", "weather_alerts", "vehicle_trips")
    return catalogue.write_catalogue({name: load_table(spark, folder, name) for name in names},
                                     run_folder(spark, "catalogue"))


# Keyed tables ----------------------------------------------------------------------

def feed_month_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the monthly KPIs into a new KPI table."""
    return reports.upsert_feed_month_kpis(spark, run_folder(spark, "kpis"), _trips(spark, folder))


def route_stats_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every batch into a new route statistics table."""
    return enrich.merge_route_stats(spark, run_folder(spark, "route-stats"), _trips(spark, folder))
