"""Generic, skew-resistant DataFrame operators with no receipt-specific logic."""
