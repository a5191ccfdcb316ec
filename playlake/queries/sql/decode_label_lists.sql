SELECT source, list_text, state, array_to_string(labels, '|') AS labels,
    array_to_string(normalized, '|') AS normalized, len(normalized)::INT AS label_count, row_count
FROM sheet_lists
