-- uses: cleaned_records
SELECT empid, performancescore_raw, performance_category FROM cleaned_records
