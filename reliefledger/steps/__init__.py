"""Individual job steps, each run in isolation on a full table to inspect its effect on the data."""
