"""Test suite of the stageflow jobs."""
