"""Logic for merging landed rows into the normalized model, and readable views over that model."""
