"""DataFrame -> DataFrame building blocks and the reports composed from them.

* ``coupons``         - coupon selection, catalog and history joins, redemption and issuance measures.
* ``classify``        - rule and Python classifiers, outlier removal.
* ``coupon_reports``  - spend and usage by category.
* ``orders``          - valid orders, rank-limited and full per-buyer order sequences.
* ``cohorts``         - signup and repeat-order funnels.
* ``points``          - campaign point spend and grant usage.
* ``reshape``         - pivots, unpivots, calendar alignment, ordering.
* ``summary``         - the daily growth summary.
"""
