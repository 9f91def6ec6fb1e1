"""Tests for staylens."""
