-- uses: wide_table
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "\0" FROM wide_table
