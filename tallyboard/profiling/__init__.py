"""Data profiling for raw exports before they are loaded. Values are profiled as is; NaN is treated as null."""
