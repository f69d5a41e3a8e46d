"""Individual pipeline steps, for inspecting the effect of a single rule on a dataset."""
