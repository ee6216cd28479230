"""Table writers: segment replacement and atomic swaps of output tables."""
