"""DataFrame-to-DataFrame operators: rates, rankings, quality, change feeds, models."""
