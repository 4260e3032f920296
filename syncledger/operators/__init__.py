"""Set-based operators over the state tables: each answers a whole DataFrame of requests."""
