-- uses: cleaned_records
SELECT empid, attrition_flag FROM cleaned_records
