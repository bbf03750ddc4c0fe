"""Test suite for tallyloom."""
