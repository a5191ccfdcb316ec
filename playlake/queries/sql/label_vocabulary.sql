SELECT source, label, source || '_' || label AS feature,
    (row_number() OVER (ORDER BY source, label) - 1)::INT AS feature_index,
    count(*) AS row_count, count(personal_rating) AS rated_count
FROM sheet_labels
GROUP BY source, label
