-- uses: label_counts
WITH forms AS (
    SELECT dimension, label,
           translate(regexp_replace(label, '[ \t\xA0.]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           n_rows
    FROM label_counts
)
SELECT *, first(label) OVER (form ORDER BY n_rows DESC, label) AS preferred_label
FROM forms
WHERE folded <> ''
WINDOW form AS (PARTITION BY dimension, folded)
QUALIFY count(*) OVER form > 1
