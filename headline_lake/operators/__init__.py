"""DataFrame-to-DataFrame operators over envelopes, responses, cursors and
trusted articles. None of them shuffles unless it groups or joins."""
