"""Maximum inner product search (MIPS) over embeddings."""
