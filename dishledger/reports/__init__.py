"""The two payout reports and their supporting statements and exports."""
