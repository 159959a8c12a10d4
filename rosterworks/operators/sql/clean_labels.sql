-- uses: trim_text, default_blanks
FROM trim_text JOIN default_blanks USING (empid)
