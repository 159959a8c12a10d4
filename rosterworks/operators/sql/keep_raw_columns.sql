-- uses: cleaned_records
SELECT empid, performancescore_raw, dateofhire_raw, dateoftermination_raw FROM cleaned_records
