"""regstar: company-register and activity-notice analytics on Spark.

The package turns raw register exports and weekly activity-notice exports
into cleaned bronze and silver tables, a star schema with versioned company
history, data-quality reports and business answers, all as DataFrame plans.
"""
