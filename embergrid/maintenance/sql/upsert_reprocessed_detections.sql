SELECT country, satellite, acq_timestamp, latitude, longitude, brightness, frp, confidence, type, version, message_id,
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN count(*) OVER pixel > count(message_id) OVER pixel THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (FROM valid_detections UNION ALL FROM valid_messages)
WINDOW pixel AS (
    PARTITION BY country, satellite, acq_timestamp, latitude, longitude
    ORDER BY received_at DESC NULLS LAST, message_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY message_id IS NOT DISTINCT FROM first_value(message_id) OVER pixel
