"""Analyses over the warehouse: credit risk, profitability, behaviour and trends."""
