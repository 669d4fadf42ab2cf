"""Utilities for truncating lineage with durable checkpoints and inspecting Catalyst query plans."""
