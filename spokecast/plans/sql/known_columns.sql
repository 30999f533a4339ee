-- Each header name that is mapped, with the trip column that it gives.
WITH spellings (col, spelled) AS (VALUES
    ('ride_id', ['ride_id']),
    ('bike_type', ['rideable_type']),
    ('start_time', ['starttime', 'started_at']),
    ('end_time', ['stoptime', 'ended_at']),
    ('duration', ['tripduration']),
    ('start_station_id', ['start station id', 'start_station_id']),
    ('start_station_name', ['start station name', 'start_station_name']),
    ('start_lat', ['start station latitude', 'start_lat']),
    ('start_lng', ['start station longitude', 'start_lng']),
    ('end_station_id', ['end station id', 'end_station_id']),
    ('end_station_name', ['end station name', 'end_station_name']),
    ('end_lat', ['end station latitude', 'end_lat']),
    ('end_lng', ['end station longitude', 'end_lng']),
    ('user_type', ['usertype', 'member_casual']),
    ('bike_id', ['bikeid']),
    ('birth_year', ['birth year']),
    ('gender', ['gender']),
    ('postal_code', ['postal code'])
)
SELECT col, unnest(spelled) AS name FROM spellings
