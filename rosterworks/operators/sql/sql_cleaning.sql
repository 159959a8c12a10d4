-- uses: edit_dates = date_readings(roster_updates), cleaned_edits = cleaned_records(roster_updates)
SELECT DISTINCT update_id, empid, date_of_hire, date_of_termination, day AS last_review_date, salary
FROM cleaned_edits LEFT JOIN edit_dates ON text = lastperformancereview_date
