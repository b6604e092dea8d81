"""State persisted in an output folder across runs: loaded feeds, model registry, tracked runs and new-data markers."""
