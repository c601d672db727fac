SELECT *
FROM detections
