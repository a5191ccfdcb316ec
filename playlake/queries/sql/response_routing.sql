SELECT source, response_id, route, reason, deliveries FROM routed_responses
