-- Reference (DuckDB) for country_rollup_job: the rollup of the partials the stream job writes
-- equals the hourly and daily figures computed straight from the observations.
-- same as: country_hourly_rollup
