"""Models trained on the days before a cutoff and evaluated on the days from the cutoff onward."""
