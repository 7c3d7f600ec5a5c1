"""Tests for the fuelstats library."""
