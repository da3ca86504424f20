"""Column expressions for prices, times, text parsing and formatting, and arrays of bars."""
