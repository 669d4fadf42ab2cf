"""Micro-batch job execution: message sources, restarts, graceful shutdown and rate limiting."""
