"""Hourly page view dumps: lines of domain, page name, view count and size."""
