"""Column expressions for the timestamps, speeds, IDs and packed records of camera readings."""
