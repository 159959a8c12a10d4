-- uses: clamp_scores, fill_counts
FROM clamp_scores JOIN fill_counts USING (empid)
