-- uses: label_counts
SELECT dimension, label FROM label_counts
