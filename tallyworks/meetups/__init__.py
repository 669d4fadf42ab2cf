"""Meetup attendance analytics: member list comparisons, similarity search and recommendations."""
