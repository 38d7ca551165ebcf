"""DataFrame operators: response rules, news reshaping, scans, merges and sketches."""
