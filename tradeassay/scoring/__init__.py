"""Transaction risk scoring: six component scores, the composite score and the risk tier."""
