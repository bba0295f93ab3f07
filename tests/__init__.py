"""Tests of the ratingtide jobs."""
