"""Models trained on ratings and reviews, and their evaluation on holdout data."""
