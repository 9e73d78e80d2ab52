"""Table operators: panels, labels, splits, scaling, layouts and text signals."""
