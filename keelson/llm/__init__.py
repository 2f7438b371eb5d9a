"""Jobs that clean, de-duplicate and encode text corpora for model training."""
