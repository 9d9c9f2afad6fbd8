"""Parse bills of lading and letters of credit and reconcile them against the ledger."""
