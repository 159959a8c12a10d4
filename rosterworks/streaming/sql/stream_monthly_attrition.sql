-- uses: restated = monthly_attrition(roster_upsert)
FROM restated
