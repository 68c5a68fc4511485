-- Each cached IP's location label.
SELECT ip, concat_ws(', ', nullif(city, ''), nullif(region, ''), nullif(country, '')) AS label FROM lms_geo_cache
