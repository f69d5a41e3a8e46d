"""Cleaning rules, implemented as pure transformations shared by the batch and streaming jobs."""
