"""Tests for the corpus operators. All texts, identifiers and credentials are synthetic."""
