"""Usage report metrics, leaderboards, text rendering and publishing jobs."""
