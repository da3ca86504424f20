"""Models fitted to daily closing prices and their signals."""
