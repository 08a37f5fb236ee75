"""Models and rules learned from ground-truth labels or from unlabelled data."""
