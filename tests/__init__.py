"""Tests for the spendlake library."""
