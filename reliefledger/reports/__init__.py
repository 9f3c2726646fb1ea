"""Reports on funding allocation, timeliness and recipients."""
