-- uses: distinct_sessions
SELECT
    session_id,
    CASE WHEN isfinite(client_lat + client_lon + edge_lat + edge_lon) THEN 7922 * asin(least(1, sqrt(
        sin(radians(edge_lat - client_lat) / 2) ** 2
        + sin(radians(edge_lon - client_lon) / 2) ** 2 * cos(radians(client_lat)) * cos(radians(edge_lat))
    ))) END AS distance_mi,
    distance_mi * 1.60934 AS distance_km
FROM distinct_sessions
