"""Cosine similarity search.

``scoring`` handles a single query or explicit pairs. ``neighbors`` (top-k) and ``pairs`` (threshold)
handle batches of queries: ``tiles`` co-locates the vectors, and a kernel reduces each tile to its
matches. ``approximate`` prunes the candidates for either search, and ``evaluation`` measures result quality.
"""
