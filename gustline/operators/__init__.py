"""Generic DataFrame operators for keyed time series, with no turbine-specific logic."""
