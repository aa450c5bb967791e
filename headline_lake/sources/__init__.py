"""Readers and writers: the table folder, the raw layer, the trusted layer
and the cursor state."""
