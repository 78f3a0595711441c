"""Pack documents into fixed-length training sequences."""
