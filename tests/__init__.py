"""Tests for the candlemill package."""
