"""Tests for the shopgrade library."""
