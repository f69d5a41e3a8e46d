"""Batch jobs that stage raw CSV files, load them into warehouse tables and update those tables."""
