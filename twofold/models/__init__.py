"""Fitted models: feature encoding for raw columns and inference on encoded rows."""
