"""Streaming jobs that incrementally update warehouse tables.

None uses a watermark: late data is always processed, and the results match a batch run over the same
input. Streaming state is also stored in the warehouse, so it is committed atomically with the
results and stays consistent with them.
"""
