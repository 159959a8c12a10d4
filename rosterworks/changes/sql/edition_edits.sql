-- Each edition with every edit that it covers, and with the roster's own records as the oldest edits.
WITH editions AS (
    SELECT 'initial' AS edition, '' AS up_to
    UNION SELECT strftime(sent_at, '%Y-%m'), strftime(sent_at, '%Y-%m') FROM roster_updates
)
FROM editions JOIN (FROM raw_employees UNION ALL BY NAME FROM roster_updates)
    ON ifnull(strftime(sent_at, '%Y-%m'), '') <= up_to
