"""Jobs that incrementally update tables from streams or successive batches."""
