"""Rule-based detectors for known trade-based money laundering (TBML) patterns."""
