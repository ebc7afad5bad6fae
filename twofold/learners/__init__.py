"""Training jobs. Each pass over the data is shared by all folds and candidates being fitted."""
