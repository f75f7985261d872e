"""Jobs over a folder of log tables, each returning a DataFrame."""
