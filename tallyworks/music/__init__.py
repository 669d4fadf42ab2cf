"""Processing and reports for a music shop's catalogue, stored as JSON Lines."""
