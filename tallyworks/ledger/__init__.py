"""The offset ledger, which tracks each consumer group's position in the message log."""
