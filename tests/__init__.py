"""Tests for the stayrank library."""
