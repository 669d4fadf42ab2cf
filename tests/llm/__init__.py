"""Tests for the training-data operators. All texts, pages and vectors in them are synthetic."""
