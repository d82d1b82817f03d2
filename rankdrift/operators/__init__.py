"""Generic DataFrame operators with no market-specific logic.

Every operator stays correct and parallel under heavy key skew.
"""
