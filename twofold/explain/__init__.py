"""Feature importances and Shapley attributions over whole tables."""
