"""Background job analytics: outcomes, job sequences and runtime by user."""
