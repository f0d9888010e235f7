"""Tests for the corpus operators and the pipeline."""
