-- Every distinct salary and score text, with the characters that count and their value.
SELECT text,
       array_to_string(regexp_extract_all(text, '[-.0-9]'), '') AS kept,
       if(regexp_full_match(kept, '-?(\d+\.?\d*|\.\d+)'), try_cast(kept AS DECIMAL(20, 6)), NULL) AS amount
FROM (SELECT DISTINCT unnest([salary, engagementsurvey, empsatisfaction]) AS text FROM raw_employees)
