"""Tests for the tickwatch library."""
