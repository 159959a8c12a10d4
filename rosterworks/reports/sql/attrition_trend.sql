-- uses: trend_series
SELECT (row_number() OVER (ORDER BY event_month))::INT AS point_no, * FROM trend_series ORDER BY 1
