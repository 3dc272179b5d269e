"""DataFrame operators. Each takes DataFrames and parameters and returns a DataFrame;
none collects to the driver or creates a session."""
