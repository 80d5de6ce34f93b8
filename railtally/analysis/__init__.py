"""Network-wide analyses beyond the single-station dashboard."""
