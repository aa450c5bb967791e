SELECT category, y, d, run, value FROM raw_envelopes
