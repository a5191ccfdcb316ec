SELECT * EXCLUDE (variant) FROM link_decisions WHERE variant = 'today'
