"""Compliance policy: thresholds and weights shared across jobs."""

# Payments at or above the threshold must be reported; those from the floor up to it are "near" it.
REPORTING_THRESHOLD_USD = 10_000.0
NEAR_THRESHOLD_FLOOR_USD = 7_500.0

# The six risk scores of a transaction and their weights in the composite.
SCORE_WEIGHTS = {
    "ofac_risk_score": 0.30,
    "price_delta_risk_score": 0.20,
    "smurfing_risk_score": 0.15,
    "benfords_law_risk_score": 0.10,
    "geopolitical_risk_score": 0.15,
    "mahalanobis_risk_score": 0.10,
}
SCORES = tuple(SCORE_WEIGHTS)
COMPOSITE = "composite_risk_score"
ALL_SCORES = (*SCORES, COMPOSITE)

# Minimum composite score for each tier. Lower or null scores are LOW.
TIER_FLOORS = {"CRITICAL": 75, "HIGH": 50, "MEDIUM": 25}
# Tiers that raise an alert, and the required action for each.
TIER_ACTIONS = {"CRITICAL": "freeze and escalate", "HIGH": "manual review"}
ALERT_TIERS = tuple(TIER_ACTIONS)

# Maximum plausible share of a country's official trade for a single buyer.
PLAUSIBLE_TRADE_SHARE = 0.05
# Maximum allowed deviation of the ledger's benchmark prices from market prices, in percent.
DRIFT_TOLERANCE_PCT = 5.0

# Random seed for all splits, sampling and random forests.
SEED = 42
