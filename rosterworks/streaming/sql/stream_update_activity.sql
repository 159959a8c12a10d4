SELECT changed_at::DATE AS change_date, count(*) AS deliveries, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (change_type = 'delete') AS deletes,
       count(DISTINCT update_id) FILTER (sent_at > changed_at + INTERVAL 168 HOURS) AS late_updates,
       floor(max(epoch_us(sent_at) - epoch_us(changed_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM roster_updates
GROUP BY 1
