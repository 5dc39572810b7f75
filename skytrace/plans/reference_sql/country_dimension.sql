-- Reference (DuckDB) for country_dimension.
SELECT country, region, continent FROM country_regions
