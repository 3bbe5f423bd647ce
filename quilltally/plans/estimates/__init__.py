"""Approximate metrics from mergeable sketches, whose size is bounded regardless of data volume."""
