"""Person records in JSON Lines format, with an optional nested address."""
