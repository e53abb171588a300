"""Bank ledger warehouse on Spark.

Loads loosely formatted extracts into typed, keyed tables; computes daily account turnovers
and balances with currency conversion; rolls them into a monthly trial balance (Form 101);
builds the loan-side marts; finds and repairs duplicate versions and broken balance chains;
and exports, re-imports and compares reports. Every operator is a DataFrame function, and
every job runs whole date ranges as one Spark plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
