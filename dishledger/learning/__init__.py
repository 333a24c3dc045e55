"""Models for planning and reviewing payouts. Parameters per user, courier or product are stored as tables."""
