"""Tests for the reliefledger library."""
