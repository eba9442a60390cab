SELECT feed, as_bigint(id) AS circuit_id, as_string(ref) AS circuit_ref, as_string(c.name) AS name,
       as_string(c.location) AS location, as_string(c.country) AS country, as_double(c.lat) AS lat,
       as_double(c.lng) AS lng, as_int(c.alt) AS alt, as_string(c.url) AS url
FROM (
    SELECT feed, cells['circuitId'] AS id, cells['circuitRef'] AS ref, cells['name'] AS name,
           cells['location'] AS location, cells['country'] AS country, cells['lat'] AS lat, cells['lng'] AS lng,
           cells['alt'] AS alt, cells['url'] AS url
    FROM file_rows
    WHERE age = 1 AND table_name = 'circuits'
) c
