"""Jobs for a code hosting site's event archive, which stores one nested JSON event per line."""
