"""Models trained on the platform's history. Each trains only on data from before its cutoff."""
