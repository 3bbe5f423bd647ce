"""Test suite for quilltally."""
