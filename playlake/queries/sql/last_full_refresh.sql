-- The epoch second from which responses are new to the stored tables.
SELECT epoch(TIMESTAMP '2024-06-24') AS instant
