"""End-to-end jobs. Each reads from ``Inputs``, writes to a ``Store`` and returns its outputs."""
