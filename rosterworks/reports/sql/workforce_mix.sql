-- uses: reported
SELECT attribute, label, count(*) AS employees,
       100 * count(*) / (SELECT count(*) FROM reported) AS share_pct
FROM (SELECT unnest(['race', 'performance', 'tenure']) AS attribute,
             unnest([racedesc, performance_category, tenure_bucket]) AS label
      FROM reported)
GROUP BY attribute, label
