-- uses: raw_input, checking, notices
WITH timed AS (
    SELECT arrival_id, event_id, is_valid, epoch_us(received_at) AS micros
    FROM checked JOIN notices USING (file_id) WHERE event_id IS NOT NULL
)
SELECT broken.arrival_id, broken.event_id, min(repair.arrival_id) AS repair_arrival_id,
    arg_min(repair.micros - broken.micros, repair.arrival_id) / 3600e6 AS hours_to_repair
FROM (SELECT * FROM timed WHERE NOT is_valid) broken LEFT JOIN (SELECT * FROM timed WHERE is_valid) repair
    ON repair.event_id = broken.event_id AND repair.arrival_id > broken.arrival_id
    AND repair.micros BETWEEN broken.micros AND broken.micros + 168 * 3600000000
GROUP BY broken.arrival_id, broken.event_id
