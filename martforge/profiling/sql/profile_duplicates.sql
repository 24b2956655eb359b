SELECT geolocation_zip_code_prefix, if(isnan(geolocation_lat), NULL, geolocation_lat) + 0 AS geolocation_lat,
    if(isnan(geolocation_lng), NULL, geolocation_lng) + 0 AS geolocation_lng, geolocation_city, geolocation_state,
    count(*) AS copies
FROM raw_geolocation
GROUP BY ALL
HAVING count(*) > 1
