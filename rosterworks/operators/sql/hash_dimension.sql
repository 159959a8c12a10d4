-- uses: distinct_labels
SELECT *, md5(ifnull(label, '')) AS member_key FROM distinct_labels
