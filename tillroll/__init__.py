"""Receipt promotion reconciliation on Spark.

Works out what a shopper paid for each printed receipt line after coupons, by
moving coupon value onto the items it belongs to with retailer-specific rules.
The whole job is one lazy DataFrame plan: lines are shuffled once, on the
receipt and a bounded segment of its line positions, and every rule is a
column expression over that partitioning.
"""

from tillroll.plans.reconcile import reconcile, reconcile_region

__all__ = ["reconcile", "reconcile_region"]
