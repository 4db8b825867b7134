"""Tests for the branchcast library."""
