-- uses: reported, tenure_buckets
SELECT ifnull(tenure_bucket, 'none') AS published_bucket, ifnull(bucket, 'none') AS service_bucket,
       attrition_flag, count(*) AS employees,
       100 * count(*) / (SELECT count(*) FROM reported) AS share_pct
FROM reported LEFT JOIN tenure_buckets ON service_days BETWEEN first_day AND last_day
GROUP BY 1, 2, 3
